-- Runs of consecutive missing hours per site inside its stored span.
WITH h AS (SELECT DISTINCT site_id, ts FROM weather_archive),
l AS (SELECT site_id, ts, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS prev FROM h)
SELECT site_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('second', prev, ts) / 3600 - 1 AS BIGINT) AS n_hours
FROM l WHERE date_diff('second', prev, ts) > 3600
