-- Samples of 24 feature rows (NULL as 0) and the target of the next row (h = 1) over the training window.
WITH tw AS (__TRAINING_WINDOW__),
n AS (SELECT *, row_number() OVER (ORDER BY ts) - 1 AS i,
             {'gti_weighted': coalesce(CAST(gti_weighted AS DOUBLE), 0), 'wind_weighted': coalesce(CAST(wind_weighted AS DOUBLE), 0),
              'is_weekend': coalesce(CAST(is_weekend AS DOUBLE), 0)} AS f FROM tw),
s AS (SELECT a.i, a.ts AS first_ts, b.ts AS label_ts, b.price_winsorized AS y FROM n a JOIN n b ON b.i = a.i + 24)
SELECT s.label_ts, s.first_ts, list(n.f ORDER BY n.i) AS x, s.y
FROM s JOIN n ON n.i BETWEEN s.i AND s.i + 23
WHERE s.y IS NOT NULL
GROUP BY s.label_ts, s.first_ts, s.y
