-- Hourly residual load (load minus solar and wind) and renewable share per country.
SELECT country, ts, load, solar, wind_onshore, wind_offshore,
       load - solar - wind_onshore - wind_offshore AS residual_load,
       CASE WHEN load > 0 THEN (solar + wind_onshore + wind_offshore) / load END AS renewable_share
FROM (__GENERATION_WIDE__)
