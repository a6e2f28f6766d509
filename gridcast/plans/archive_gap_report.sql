-- Per site: first and last stored hour, expected, present and missing hours.
SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(date_diff('second', min(ts), max(ts)) / 3600) + 1 AS BIGINT) AS expected_hours,
       count(DISTINCT ts) AS present_hours,
       CAST(floor(date_diff('second', min(ts), max(ts)) / 3600) + 1 AS BIGINT) - count(DISTINCT ts) AS missing_hours
FROM weather_archive GROUP BY site_id
