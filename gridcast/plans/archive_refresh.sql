-- Archive merged with every decodable history payload (site coordinates and region, batch_id = fetch_id), newest fetch winning.
WITH pa AS (
  SELECT d.site_id, s.region, s.lat, s.lon, d.ts, d.temperature, d.wind_speed, d.sunshine_s, d.gti,
         d.lat_api, d.lon_api, d.elevation, d.generationtime_ms, d.api_call_ts, d.fetch_id AS batch_id
  FROM (__DECODE_ARCHIVE_PAYLOADS__) d LEFT JOIN weather_sites s ON s.site_id = d.site_id
), u AS (
  SELECT site_id, region, lat, lon, ts, temperature, wind_speed, sunshine_s, gti, lat_api, lon_api, elevation,
         generationtime_ms, api_call_ts, batch_id FROM weather_archive
  UNION ALL SELECT * FROM pa
)
SELECT site_id, region, lat, lon, ts,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
       CASE WHEN isnan(sunshine_s) THEN NULL ELSE sunshine_s END AS sunshine_s,
       CASE WHEN isnan(gti) THEN NULL ELSE gti END AS gti,
       lat_api, lon_api, elevation, generationtime_ms, api_call_ts, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY api_call_ts DESC, batch_id DESC) AS rn FROM u)
WHERE rn = 1
