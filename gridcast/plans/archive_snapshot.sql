-- Current archive state: one row per (site_id, ts), newest fetch winning, NaN measures as NULL.
SELECT site_id, region, lat, lon, ts,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN isnan(sunshine_s) THEN NULL ELSE sunshine_s END AS sunshine_s,
       CASE WHEN isnan(gti) THEN NULL ELSE gti END AS gti,
       lat_api, lon_api, elevation, generationtime_ms, api_call_ts, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY api_call_ts DESC, batch_id DESC) AS rn
  FROM weather_archive
) WHERE rn = 1
