-- Per hour of day: 0.0001 and 0.999 interpolated quantiles of weighted wind.
WITH st AS (__STITCH_HISTORY_FORECAST__)
SELECT CAST(hour(ts) AS INTEGER) AS hour, quantile_cont(wind_weighted, 0.0001) AS wind_min,
       quantile_cont(wind_weighted, 0.999) AS wind_max, count(wind_weighted) AS n_values
FROM st WHERE wind_weighted IS NOT NULL GROUP BY ALL
