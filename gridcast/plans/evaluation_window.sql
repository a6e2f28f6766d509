-- First 168 feature rows from the first hour of the Berlin day of the default origin.
WITH ft AS (__BUILD_FEATURE_TABLE__),
d AS (SELECT CAST(date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS DATE) AS day FROM market_payloads),
t AS (SELECT min(ts) AS t0 FROM ft, d WHERE CAST(timezone('Europe/Berlin', ts) AS DATE) = d.day),
w AS (SELECT ft.*, row_number() OVER (ORDER BY ts) AS r FROM ft, t WHERE ts >= t.t0)
SELECT ts, price, gti_weighted, wind_weighted FROM w WHERE r <= 168
