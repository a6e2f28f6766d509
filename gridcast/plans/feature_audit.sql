-- Size, repeated hours, span, missing hours and forecast overlap of each feature-table input.
WITH h AS (__NATIONAL_WEATHER_HISTORY__), f AS (__NATIONAL_WEATHER_FORECAST__),
p AS (SELECT * FROM (__HOURLY_PRICES__) WHERE price IS NOT NULL AND zone = (SELECT min(zone) FROM (__HOURLY_PRICES__) WHERE price IS NOT NULL)),
ft AS (__BUILD_FEATURE_TABLE__),
u AS (SELECT 'history' AS input_name, ts FROM h UNION ALL SELECT 'forecast', ts FROM f
      UNION ALL SELECT 'price', ts FROM p UNION ALL SELECT 'features', ts FROM ft)
SELECT input_name, count(*) AS n_rows, count(*) - count(DISTINCT ts) AS n_removed, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(date_diff('second', min(ts), max(ts)) / 3600) + 1 AS BIGINT) - count(DISTINCT ts) AS missing_hours,
       CASE WHEN input_name = 'forecast' THEN (SELECT count(*) FROM (SELECT DISTINCT ts FROM f) JOIN (SELECT DISTINCT ts FROM h) USING (ts)) END AS overlap_hours
FROM u GROUP BY input_name
