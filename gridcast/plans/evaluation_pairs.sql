-- Long form (zone, model, actual, prediction) of the evaluation week.
SELECT zone, ts, 'naive_24' AS model, price AS actual, naive_24 AS prediction FROM (__EVALUATION_ROWS__)
UNION ALL
SELECT zone, ts, 'naive_168', price, naive_168 FROM (__EVALUATION_ROWS__)
