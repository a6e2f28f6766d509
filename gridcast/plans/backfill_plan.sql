-- Next history request per site; as_of is midnight UTC of the latest weather payload fetch, 400-day window.
WITH p AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 2 DAY AS e FROM weather_payloads),
hw AS (SELECT site_id, max(ts) AS last_ts FROM weather_archive GROUP BY site_id),
x AS (
  SELECT s.site_id, s.lat, s.lon, p.e,
         CASE WHEN hw.last_ts IS NULL OR hw.last_ts < p.e - INTERVAL 400 DAY THEN p.e - INTERVAL 400 DAY ELSE hw.last_ts END AS f
  FROM weather_sites s CROSS JOIN p LEFT JOIN hw USING (site_id)
)
SELECT site_id, lat, lon, CAST(f AS DATE) AS start_date, CAST(e AS DATE) AS end_date FROM x WHERE f <= e
