-- Per-zone description of non-null hourly prices with exact interpolated quartiles.
WITH hp AS (__HOURLY_PRICES__)
SELECT zone, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM hp WHERE price IS NOT NULL GROUP BY zone
