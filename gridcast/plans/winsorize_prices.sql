-- Per-zone order-statistic winsorizing of hourly prices with limits 0.002.
WITH hp AS (__HOURLY_PRICES__),
v AS (SELECT zone, price, row_number() OVER (PARTITION BY zone ORDER BY price) AS r, count(*) OVER (PARTITION BY zone) AS n
      FROM hp WHERE price IS NOT NULL),
b AS (SELECT zone, max(CASE WHEN r = floor(n * 0.002) + 1 THEN price END) AS lower,
             max(CASE WHEN r = n - floor(n * 0.002) THEN price END) AS upper FROM v GROUP BY zone)
SELECT hp.zone, ts, price,
       CASE WHEN price IS NULL THEN NULL ELSE least(greatest(price, lower), upper) END AS price_winsorized,
       lower, upper
FROM hp LEFT JOIN b USING (zone)
