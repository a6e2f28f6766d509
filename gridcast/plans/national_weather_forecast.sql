-- National hourly forecast: latest forecast per site-hour, region means, hub-height wind, weights, sums and means.
WITH f AS (SELECT * FROM (__DECODE_FORECAST_PAYLOADS__) WHERE ts IS NOT NULL),
l AS (
  SELECT f.*, s.region FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM f) f
  LEFT JOIN weather_sites s ON s.site_id = f.site_id WHERE rn = 1
), reg AS (
  SELECT region, ts, avg(temperature) AS temperature, avg(wind_speed_80m) AS w80, avg(wind_speed_120m) AS w120,
         avg(sunshine_s) AS sunshine_s, avg(gti) AS gti
  FROM l GROUP BY region, ts
), w AS (
  SELECT r.*, coalesce((w80 + w120) / 2, w80, w120) AS wind_speed,
         coalesce(rw.sun_weight, 0) AS sun_weight, coalesce(rw.wind_weight, 0) AS wind_weight
  FROM reg r LEFT JOIN region_weights rw ON rw.year = year(r.ts) AND rw.region = r.region
)
SELECT ts, avg(temperature) AS temperature, avg(wind_speed) AS wind_speed,
       avg(w80) AS wind_speed_80m, avg(w120) AS wind_speed_120m,
       avg(sunshine_s) AS sunshine_s, avg(gti) AS gti,
       coalesce(sum(sun_weight), 0) AS sun_weight, coalesce(sum(wind_weight), 0) AS wind_weight,
       coalesce(sum(sunshine_s * sun_weight), 0) AS sunshine_weighted,
       coalesce(sum(gti * sun_weight), 0) AS gti_weighted,
       coalesce(sum(wind_speed * wind_weight), 0) AS wind_weighted,
       'forecast' AS source
FROM w GROUP BY ts
