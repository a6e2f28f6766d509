-- Per region and hour: means of the non-null site values over the current archive state, and the site count.
WITH snap AS (__ARCHIVE_SNAPSHOT__)
SELECT s.region, snap.ts, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed,
       avg(sunshine_s) AS sunshine_s, avg(gti) AS gti, count(*) AS n_sites
FROM snap LEFT JOIN weather_sites s ON s.site_id = snap.site_id
GROUP BY s.region, snap.ts
