-- 24 context and up to 168 horizon rows around the default origin; the stand-in prediction is the target 168 hours earlier.
WITH mt AS (__PREPARE_MODEL_TABLE__),
o AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS origin FROM market_payloads),
b AS (SELECT mt.*, -row_number() OVER (ORDER BY ts DESC) AS off FROM mt, o WHERE ts < o.origin),
a AS (SELECT mt.*, row_number() OVER (ORDER BY ts) - 1 AS off FROM mt, o WHERE ts >= o.origin),
fr AS (SELECT * FROM b WHERE off >= -24 UNION ALL SELECT * FROM a WHERE off < 168)
SELECT fr.ts, CAST(fr.off AS INTEGER) AS "offset", fr.gti_weighted, fr.wind_weighted, fr.is_weekend,
       fr.price_winsorized AS real,
       CASE WHEN fr.off >= 0 THEN p.price_winsorized END AS prediction
FROM fr LEFT JOIN mt p ON p.ts = fr.ts - INTERVAL 168 HOUR
