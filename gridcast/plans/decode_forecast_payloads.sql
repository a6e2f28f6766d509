-- Forecast payloads (status 200, equal arrays) exploded to one row per fetch and position, with hub-height wind.
WITH p AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, site_id, fetched_at, body FROM weather_payloads
  WHERE endpoint = 'forecast' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), j AS (
  SELECT fetch_id, site_id, fetched_at,
         CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS a,
         CAST(json_extract(body, '$.hourly.wind_speed_80m') AS DOUBLE[]) AS w80,
         CAST(json_extract(body, '$.hourly.wind_speed_120m') AS DOUBLE[]) AS w120,
         CAST(json_extract(body, '$.hourly.sunshine_duration') AS DOUBLE[]) AS c,
         CAST(json_extract(body, '$.hourly.global_tilted_irradiance') AS DOUBLE[]) AS d
  FROM p
), ok AS (
  SELECT * FROM j WHERE t IS NOT NULL AND a IS NOT NULL AND w80 IS NOT NULL AND w120 IS NOT NULL
    AND c IS NOT NULL AND d IS NOT NULL AND len(a) = len(t) AND len(w80) = len(t)
    AND len(w120) = len(t) AND len(c) = len(t) AND len(d) = len(t)
)
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS pos, site_id, fetched_at,
       try_strptime(t[i], '%Y-%m-%dT%H:%M') AT TIME ZONE 'UTC' AS ts,
       a[i] AS temperature, w80[i] AS wind_speed_80m, w120[i] AS wind_speed_120m,
       coalesce((w80[i] + w120[i]) / 2, w80[i], w120[i]) AS wind_speed,
       c[i] AS sunshine_s, d[i] AS gti
FROM ok, generate_series(1, len(t)) AS g(i)
