-- Model table: calendar flags, order-statistic winsorized price, monthly solar peak and hourly wind band envelopes.
WITH ft AS (__BUILD_FEATURE_TABLE__),
v AS (SELECT price, row_number() OVER (ORDER BY price) AS r, count(*) OVER () AS n FROM ft WHERE price IS NOT NULL),
b AS (SELECT max(CASE WHEN r = floor(n * 0.002) + 1 THEN price END) AS lo,
             max(CASE WHEN r = n - floor(n * 0.002) THEN price END) AS hi FROM v),
pk AS (SELECT month(ts) AS month, hour(ts) AS hour, coalesce(max(gti_weighted) FILTER (WHERE gti_weighted > 0.1), 0) AS gti_peak
       FROM ft GROUP BY ALL),
wb AS (SELECT hour(ts) AS hour, quantile_cont(wind_weighted, 0.0001) AS wind_min, quantile_cont(wind_weighted, 0.999) AS wind_max
       FROM ft WHERE wind_weighted IS NOT NULL GROUP BY ALL)
SELECT ts, source, gti_weighted, wind_weighted, sunshine_weighted, price, dayname(ts) AS weekday,
       CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend, CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN price IS NULL THEN NULL ELSE least(greatest(price, b.lo), b.hi) END AS price_winsorized,
       pk.gti_peak, 0.6 * pk.gti_peak AS gti_sim, 0.6 * sunshine_weighted AS sunshine_sim,
       wb.wind_min, wb.wind_max, wb.wind_min + 0.5 * (wb.wind_max - wb.wind_min) AS wind_sim
FROM ft CROSS JOIN b
LEFT JOIN pk ON pk.month = month(ft.ts) AND pk.hour = hour(ft.ts)
LEFT JOIN wb ON wb.hour = hour(ft.ts)
