-- History payloads in the archive's shape: requested and served coordinates, region, elevation, service and call time.
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, site_id, requested_lat, requested_lon, fetched_at, body FROM weather_payloads
  WHERE endpoint = 'archive' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), j AS (
  SELECT fetch_id, site_id, requested_lat, requested_lon, fetched_at,
         CAST(json_extract(body, '$.latitude') AS DOUBLE) AS lat_api,
         CAST(json_extract(body, '$.longitude') AS DOUBLE) AS lon_api,
         CAST(json_extract(body, '$.elevation') AS DOUBLE) AS elevation,
         CAST(json_extract(body, '$.generationtime_ms') AS DOUBLE) AS generationtime_ms,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS a,
         CAST(json_extract(body, '$.hourly.wind_speed_100m') AS DOUBLE[]) AS b,
         CAST(json_extract(body, '$.hourly.sunshine_duration') AS DOUBLE[]) AS c,
         CAST(json_extract(body, '$.hourly.global_tilted_irradiance') AS DOUBLE[]) AS d
  FROM p
), ok AS (
  SELECT * FROM j WHERE t IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
    AND len(a) = len(t) AND len(b) = len(t) AND len(c) = len(t) AND len(d) = len(t)
)
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS pos, ok.site_id, s.region, requested_lat AS lat, requested_lon AS lon,
       try_strptime(t[i], '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS ts,
       a[i] AS temperature, b[i] AS wind_speed, c[i] AS sunshine_s, d[i] AS gti,
       lat_api, lon_api, elevation, generationtime_ms, fetched_at AS api_call_ts
FROM ok LEFT JOIN weather_sites s ON s.site_id = ok.site_id, generate_series(1, len(t)) AS g(i)
