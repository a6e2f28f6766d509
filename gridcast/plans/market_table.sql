-- Generation mix of the first zone's country beside the first zone's hourly price (first zone: smallest code with prices).
WITH hp AS (__HOURLY_PRICES__),
z AS (SELECT min(zone) AS zone FROM hp WHERE price IS NOT NULL),
g AS (SELECT gw.* FROM (__GENERATION_WIDE__) gw, z WHERE gw.country = lower(split_part(z.zone, '-', 1))),
p AS (SELECT hp.ts, hp.price FROM hp, z WHERE hp.zone = z.zone)
SELECT date_trunc('second', coalesce(g.ts, p.ts)) AS ts, solar, wind_onshore, wind_offshore, hydro_run_of_river, biomass,
       fossil_gas, hard_coal, load, p.price
FROM g FULL JOIN p ON date_trunc('second', g.ts) = date_trunc('second', p.ts)
