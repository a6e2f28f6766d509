-- Bias and error of every fetched forecast hour against the merged archive, per region, measure and days ahead.
WITH f AS (__DECODE_FORECAST_PAYLOADS__), o AS (__ARCHIVE_REFRESH__), j AS (
  SELECT s.region, date_diff('day', CAST(f.fetched_at AS DATE), CAST(f.ts AS DATE)) AS lead_day,
         f.temperature - o.temperature AS temperature, f.wind_speed - o.wind_speed AS wind_speed,
         f.sunshine_s - o.sunshine_s AS sunshine_s, f.gti - o.gti AS gti
  FROM f JOIN o ON o.site_id = f.site_id AND o.ts = f.ts JOIN weather_sites s ON s.site_id = f.site_id
)
SELECT region, measure, CAST(lead_day AS INTEGER) AS lead_day, count(*) AS n_pairs, avg(e) AS bias, avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse
FROM (UNPIVOT j ON temperature, wind_speed, sunshine_s, gti INTO NAME measure VALUE e)
GROUP BY ALL
