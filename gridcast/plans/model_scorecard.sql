-- RMSE, MAE, residual std, R squared, market std and relative RMSE of the naive stand-ins.
WITH p AS (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual - prediction END AS e,
                     CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual END AS a
           FROM (__EVALUATION_PAIRS__)),
g AS (SELECT zone, model, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, stddev_samp(e) AS residual_std,
             sum(e * e) AS sse, var_pop(a) * count(a) AS sst, count(e) AS n, stddev_samp(actual) AS market_std,
             stddev_samp(a) AS sdp FROM p GROUP BY ALL)
SELECT zone, model, rmse, mae, residual_std,
       CASE WHEN n = 0 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2,
       market_std, CASE WHEN sdp > 0 THEN rmse / sdp END AS relative_rmse
FROM g
