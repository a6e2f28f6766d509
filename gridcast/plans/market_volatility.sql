-- Weekly (Monday to Sunday) sample standard deviation of hourly prices per zone.
WITH hp AS (__HOURLY_PRICES__)
SELECT zone, CAST(date_trunc('week', ts) AS DATE) + 6 AS week_end,
       stddev_samp(price) AS std_price, count(price) AS n_hours
FROM hp WHERE price IS NOT NULL GROUP BY ALL
