-- Per site and UTC day of the current archive: stored hours, hours with all measures, share of the day complete.
SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS stored_hours,
       count(*) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL AND sunshine_s IS NOT NULL AND gti IS NOT NULL) AS complete_hours,
       count(*) FILTER (WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL AND sunshine_s IS NOT NULL AND gti IS NOT NULL) / 24.0 AS completeness
FROM (__ARCHIVE_SNAPSHOT__) GROUP BY ALL
