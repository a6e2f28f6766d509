-- Up to 52 x 168 model rows just before the default origin.
WITH mt AS (__PREPARE_MODEL_TABLE__),
o AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS origin FROM market_payloads),
r AS (SELECT mt.*, row_number() OVER (ORDER BY ts DESC) AS rn FROM mt, o WHERE ts < o.origin)
SELECT ts, gti_weighted, wind_weighted, is_weekend, price_winsorized FROM r WHERE rn <= 52 * 168
