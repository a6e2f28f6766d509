-- Per site: rows, distinct hours, rows removed by one-row-per-hour dedup, exact copies.
WITH d AS (SELECT site_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM weather_archive) GROUP BY site_id),
k AS (SELECT site_id, count(*) AS n_rows, count(DISTINCT ts) AS n_keys FROM weather_archive GROUP BY site_id)
SELECT site_id, n_rows, n_keys, n_rows - n_keys AS n_removed, n_rows - n_distinct AS n_copies,
       n_rows - n_keys > 0 AS has_duplicates
FROM k JOIN d USING (site_id)
