-- Per zone: first 168 hourly price rows from the first hour of the evaluation day (Berlin date of the last market refresh minus 8 days), with 24 h and 168 h naive forecasts.
WITH hp AS (__HOURLY_PRICES__),
d AS (SELECT CAST(date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS DATE) AS day FROM market_payloads),
nv AS (
  SELECT hp.zone, hp.ts, hp.price, a.price AS naive_24, b.price AS naive_168
  FROM hp LEFT JOIN hp a ON a.zone = hp.zone AND a.ts = hp.ts - INTERVAL 24 HOUR
          LEFT JOIN hp b ON b.zone = hp.zone AND b.ts = hp.ts - INTERVAL 168 HOUR
),
t0 AS (SELECT zone, min(ts) AS t0 FROM nv, d WHERE CAST(timezone('Europe/Berlin', ts) AS DATE) = d.day GROUP BY zone),
w AS (SELECT nv.*, row_number() OVER (PARTITION BY nv.zone ORDER BY ts) AS r FROM nv JOIN t0 ON nv.zone = t0.zone AND nv.ts >= t0.t0)
SELECT zone, ts, price, naive_24, naive_168 FROM w WHERE r <= 168
