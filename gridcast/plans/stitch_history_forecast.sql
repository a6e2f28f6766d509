-- National history and forecast on one hourly axis, the whole history row winning on overlap.
WITH h AS (__NATIONAL_WEATHER_HISTORY__), f AS (__NATIONAL_WEATHER_FORECAST__)
SELECT ts, source, temperature, wind_speed, NULL::DOUBLE AS wind_speed_80m, NULL::DOUBLE AS wind_speed_120m,
       sunshine_s, gti, sun_weight, wind_weight, sunshine_weighted, gti_weighted, wind_weighted FROM h
UNION ALL
SELECT ts, source, temperature, wind_speed, wind_speed_80m, wind_speed_120m,
       sunshine_s, gti, sun_weight, wind_weight, sunshine_weighted, gti_weighted, wind_weighted
FROM f WHERE ts NOT IN (SELECT ts FROM h)
