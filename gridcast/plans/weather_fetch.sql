-- Each request's tries are its distinct fetches in order; it ends with the first success or the third try.
WITH tries AS (
    SELECT CAST(fetched_at AS DATE) AS run_date, site_id, endpoint, status, body,
           row_number() OVER (PARTITION BY CAST(fetched_at AS DATE), site_id, endpoint ORDER BY fetched_at, fetch_id) AS n
    FROM (SELECT DISTINCT fetch_id, site_id, endpoint, fetched_at, status, body FROM weather_payloads)
), success AS (
    SELECT run_date, site_id, endpoint, min(n) AS n FROM tries WHERE status = 200 AND n <= 3 GROUP BY ALL
), requests AS (
    SELECT d.run_date, s.site_id, e.endpoint
    FROM (SELECT DISTINCT run_date FROM tries) d, weather_sites s, (VALUES ('archive'), ('forecast')) e(endpoint)
)
SELECT r.run_date, r.site_id, r.endpoint, CAST(coalesce(w.n, 3) AS INT) AS tries, t.status,
       CASE WHEN t.status = 200 THEN t.body END AS body
FROM requests r
LEFT JOIN success w USING (run_date, site_id, endpoint)
LEFT JOIN tries t ON t.run_date = r.run_date AND t.site_id = r.site_id AND t.endpoint = r.endpoint AND t.n = coalesce(w.n, 3)
