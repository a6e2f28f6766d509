-- Per zone, hourly prices of the week ending at the zone's latest hour (k = 0).
WITH hp AS (__HOURLY_PRICES__), m AS (SELECT zone, max(ts) AS m FROM hp GROUP BY zone)
SELECT hp.zone, hp.ts, hp.price, hp.n_values FROM hp JOIN m USING (zone)
WHERE hp.ts BETWEEN m.m - INTERVAL 7 DAY AND m.m
