-- Feature table for the first bidding zone with prices: stitched weather full-joined to its hourly prices.
WITH st AS (__STITCH_HISTORY_FORECAST__),
hp AS (SELECT * FROM (__HOURLY_PRICES__) WHERE zone = (SELECT min(zone) FROM (__HOURLY_PRICES__) WHERE price IS NOT NULL))
SELECT coalesce(st.ts, hp.ts) AS ts, source, temperature, wind_speed, wind_speed_80m, wind_speed_120m,
       sunshine_s, gti, sun_weight, wind_weight, sunshine_weighted, gti_weighted, wind_weighted, hp.price
FROM st FULL JOIN hp ON st.ts = hp.ts
