-- Feature rows within seven days of the first forecast hour.
WITH ft AS (__BUILD_FEATURE_TABLE__), t AS (SELECT min(ts) FILTER (WHERE source = 'forecast') AS t0 FROM ft)
SELECT ts, source, gti_weighted, wind_weighted, sunshine_s, temperature, price
FROM ft, t WHERE ts BETWEEN t0 - INTERVAL 7 DAY AND t0 + INTERVAL 7 DAY
