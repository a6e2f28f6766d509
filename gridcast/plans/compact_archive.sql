-- Deduplicated archive rows with their UTC month.
SELECT site_id, ts, region, temperature, wind_speed, sunshine_s, gti, api_call_ts, batch_id,
       CAST(date_trunc('month', ts) AS DATE) AS month
FROM (__ARCHIVE_SNAPSHOT__)
