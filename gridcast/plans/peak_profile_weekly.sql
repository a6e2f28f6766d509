-- Largest weighted irradiance above 0.1 per ISO week and hour, else 0.
WITH st AS (__STITCH_HISTORY_FORECAST__)
SELECT CAST(weekofyear(ts) AS INTEGER) AS week, CAST(hour(ts) AS INTEGER) AS hour,
       coalesce(max(gti_weighted) FILTER (WHERE gti_weighted > 0.1), 0) AS gti_peak,
       CAST((weekofyear(ts) - 1) * 24 + hour(ts) AS INTEGER) AS profile_pos
FROM st GROUP BY ALL
