-- Blocks of 24 hours over the horizon (168, cut at the feature table's end) with epochs max(20, 50 - 10 (b - 1)).
WITH ft AS (__BUILD_FEATURE_TABLE__),
o AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS origin FROM market_payloads),
h AS (SELECT least(count(*), 168) AS h FROM ft, o WHERE ts >= o.origin),
b AS (SELECT CAST(g AS INTEGER) AS block_no, h.h FROM h, generate_series(1, CAST(ceil(h.h / 24.0) AS BIGINT)) AS t(g))
SELECT block_no, CAST((block_no - 1) * 24 AS INTEGER) AS start_offset,
       CAST(least(block_no * 24, h) AS INTEGER) AS end_offset,
       CAST(least(block_no * 24, h) - (block_no - 1) * 24 AS INTEGER) AS n_hours,
       CAST(greatest(20, 50 - (block_no - 1) * 10) AS INTEGER) AS epochs
FROM b
