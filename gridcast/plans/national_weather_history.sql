-- National hourly history: dedup per site-hour, region means, yearly weights, sums and means over regions.
WITH snap AS (
  SELECT a.site_id, s.region, a.ts,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         CASE WHEN isnan(sunshine_s) THEN NULL ELSE sunshine_s END AS sunshine_s,
         CASE WHEN isnan(gti) THEN NULL ELSE gti END AS gti
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY api_call_ts DESC, batch_id DESC) AS rn
        FROM weather_archive) a
  LEFT JOIN weather_sites s ON s.site_id = a.site_id
  WHERE rn = 1
), reg AS (
  SELECT region, ts, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed,
         avg(sunshine_s) AS sunshine_s, avg(gti) AS gti
  FROM snap GROUP BY region, ts
), w AS (
  SELECT r.*, coalesce(rw.sun_weight, 0) AS sun_weight, coalesce(rw.wind_weight, 0) AS wind_weight
  FROM reg r LEFT JOIN region_weights rw ON rw.year = year(r.ts) AND rw.region = r.region
)
SELECT ts, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed,
       avg(sunshine_s) AS sunshine_s, avg(gti) AS gti,
       coalesce(sum(sun_weight), 0) AS sun_weight, coalesce(sum(wind_weight), 0) AS wind_weight,
       coalesce(sum(sunshine_s * sun_weight), 0) AS sunshine_weighted,
       coalesce(sum(gti * sun_weight), 0) AS gti_weighted,
       coalesce(sum(wind_speed * wind_weight), 0) AS wind_weighted,
       'history' AS source
FROM w GROUP BY ts
