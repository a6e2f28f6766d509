-- Fetch attempts per site, endpoint and UTC day: attempts, successes, last status and outcome.
WITH a AS (SELECT DISTINCT fetch_id, site_id, endpoint, fetched_at, status FROM weather_payloads),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, endpoint, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM a)
SELECT site_id, endpoint, CAST(fetched_at AS DATE) AS fetch_day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 200) AS successes,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       CASE WHEN count(*) FILTER (WHERE status = 200) > 0 THEN 'ok' ELSE 'failed' END AS outcome
FROM r GROUP BY ALL
