-- End of history, start of forecast, end of prices and size of the feature table.
WITH ft AS (__BUILD_FEATURE_TABLE__)
SELECT min(ts) FILTER (WHERE source = 'forecast') AS first_forecast_ts,
       max(ts) FILTER (WHERE source = 'history') AS last_history_ts,
       max(ts) FILTER (WHERE price IS NOT NULL) AS last_price_ts,
       count(*) AS n_rows
FROM ft
