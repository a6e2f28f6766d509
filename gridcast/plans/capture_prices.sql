-- Output-weighted price of each production type per zone and UTC month, beside the plain mean price.
WITH p AS (__HOURLY_PRICES__), g AS (__HOURLY_GENERATION__)
SELECT p.zone, g.production_type, CAST(date_trunc('month', p.ts) AS DATE) AS month, count(*) AS n_hours,
       sum(mw) AS energy_mwh, avg(price) AS mean_price,
       CASE WHEN sum(mw) <> 0 THEN sum(mw * price) / sum(mw) END AS capture_price,
       CASE WHEN avg(price) <> 0 AND sum(mw) <> 0 THEN sum(mw * price) / sum(mw) / avg(price) END AS capture_rate
FROM p JOIN g ON lower(g.country) = lower(split_part(p.zone, '-', 1)) AND g.ts = p.ts
WHERE price IS NOT NULL AND mw IS NOT NULL
GROUP BY ALL
