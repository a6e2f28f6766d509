-- Daily weather per region from hourly region means; sunshine as hours per day.
WITH r AS (__REGION_HOURLY_MEANS__)
SELECT region, CAST(ts AS DATE) AS day, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed,
       avg(gti) AS gti, sum(sunshine_s) / 3600.0 AS sunshine_h, count(*) AS n_hours
FROM r GROUP BY ALL
