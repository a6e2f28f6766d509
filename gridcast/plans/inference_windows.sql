-- For each of the first 168 model rows from the default origin: the 24 preceding feature rows (NULL as 0).
WITH mt AS (__PREPARE_MODEL_TABLE__),
o AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS origin FROM market_payloads),
n AS (SELECT mt.ts, row_number() OVER (ORDER BY mt.ts) - 1 AS i,
             {'gti_weighted': coalesce(CAST(gti_weighted AS DOUBLE), 0), 'wind_weighted': coalesce(CAST(wind_weighted AS DOUBLE), 0),
              'is_weekend': coalesce(CAST(is_weekend AS DOUBLE), 0)} AS f FROM mt),
h AS (SELECT n.ts, n.i, row_number() OVER (ORDER BY n.ts) - 1 AS step FROM n, o WHERE n.ts >= o.origin)
SELECT h.ts, CAST(h.step AS INTEGER) AS step, list(n.f ORDER BY n.i) AS x
FROM h JOIN n ON n.i BETWEEN h.i - 24 AND h.i - 1
WHERE h.step < 168 AND h.i >= 24
GROUP BY h.ts, h.step
