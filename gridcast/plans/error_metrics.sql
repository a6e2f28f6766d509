-- MSE, MAE and R squared of the naive stand-ins over the evaluation week.
WITH p AS (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual - prediction END AS e,
                     CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual END AS a
           FROM (__EVALUATION_PAIRS__)),
g AS (SELECT zone, model, count(e) AS n_pairs, avg(e * e) AS mse, avg(abs(e)) AS mae, sum(e * e) AS sse,
             var_pop(a) * count(a) AS sst FROM p GROUP BY ALL)
SELECT zone, model, n_pairs, mse, mae,
       CASE WHEN n_pairs = 0 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM g
