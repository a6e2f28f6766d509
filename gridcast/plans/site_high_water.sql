-- Latest stored hour and distinct stored hours per configured site.
SELECT s.site_id, s.region, a.last_ts, coalesce(a.n_hours, 0) AS n_hours
FROM weather_sites s
LEFT JOIN (SELECT site_id, max(ts) AS last_ts, count(DISTINCT ts) AS n_hours FROM weather_archive GROUP BY site_id) a
  USING (site_id)
