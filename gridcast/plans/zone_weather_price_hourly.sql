-- Per bidding zone with prices: national history full-joined to the zone's hourly prices.
WITH h AS (__NATIONAL_WEATHER_HISTORY__), hp AS (__HOURLY_PRICES__),
z AS (SELECT DISTINCT zone FROM hp),
zh AS (SELECT z.zone, h.* FROM z, h)
SELECT coalesce(zh.zone, hp.zone) AS zone, coalesce(zh.ts, hp.ts) AS ts, gti_weighted, wind_weighted,
       sunshine_weighted, temperature, hp.price
FROM zh FULL JOIN hp ON zh.zone = hp.zone AND zh.ts = hp.ts
