-- Hourly zone prices: decodable price payloads of known bidding zones, latest non-null value per instant, hourly mean on a gap-free spine.
WITH p AS (
  SELECT DISTINCT fetch_id, fetched_at, area, body FROM market_payloads
  WHERE endpoint = 'price' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), z AS (
  SELECT p.fetch_id, p.fetched_at, a.area_code AS zone,
         CAST(json_extract(body, '$.unix_seconds') AS BIGINT[]) AS secs,
         CAST(json_extract(body, '$.price') AS DOUBLE[]) AS prices
  FROM p JOIN market_areas a
    ON lower(a.area_code) = lower(regexp_replace(p.area, '^\s+|\s+$', '', 'g')) AND a.kind = 'bidding_zone'
), pts AS (
  SELECT zone, fetched_at, fetch_id, unnest(secs) AS s, unnest(prices) AS v
  FROM z WHERE secs IS NOT NULL AND prices IS NOT NULL AND len(secs) = len(prices)
), kept AS (
  SELECT zone, to_timestamp(s) AS instant, v FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, s ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM pts WHERE v IS NOT NULL AND NOT isnan(v)) WHERE rn = 1
), hr AS (
  SELECT zone, date_trunc('hour', instant) AS ts, avg(v) AS price, CAST(count(*) AS INTEGER) AS n_values
  FROM kept GROUP BY ALL
), sp AS (
  SELECT zone, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hr GROUP BY zone
)
SELECT sp.zone, sp.ts, hr.price, CAST(coalesce(hr.n_values, 0) AS INTEGER) AS n_values
FROM sp LEFT JOIN hr USING (zone, ts)
