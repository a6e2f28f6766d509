-- Mean squared, absolute and Huber loss of the naive stand-ins over all hours per zone.
WITH hp AS (__HOURLY_PRICES__),
nv AS (
  SELECT hp.zone, hp.price, a.price AS naive_24, b.price AS naive_168
  FROM hp LEFT JOIN hp a ON a.zone = hp.zone AND a.ts = hp.ts - INTERVAL 24 HOUR
          LEFT JOIN hp b ON b.zone = hp.zone AND b.ts = hp.ts - INTERVAL 168 HOUR
),
p AS (SELECT zone, 'naive_24' AS model, price - naive_24 AS e FROM nv WHERE price IS NOT NULL AND naive_24 IS NOT NULL
      UNION ALL SELECT zone, 'naive_168', price - naive_168 FROM nv WHERE price IS NOT NULL AND naive_168 IS NOT NULL)
SELECT zone, model, count(*) AS n, avg(e * e) AS mse_loss, avg(abs(e)) AS mae_loss,
       avg(CASE WHEN abs(e) < 1 THEN 0.5 * e * e ELSE abs(e) - 0.5 END) AS huber_loss
FROM p GROUP BY ALL
