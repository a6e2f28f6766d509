-- Hourly generation per country and production type: decodable payloads, latest non-null value per instant, hourly mean on a spine.
WITH p AS (
  SELECT DISTINCT fetch_id, fetched_at, area, body FROM market_payloads
  WHERE endpoint = 'public_power' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), z AS (
  SELECT p.fetch_id, p.fetched_at, a.area_code AS country,
         CAST(json_extract(body, '$.unix_seconds') AS BIGINT[]) AS secs,
         CAST(json_extract(body, '$.production_types') AS STRUCT(name VARCHAR, data DOUBLE[])[]) AS types
  FROM p JOIN market_areas a
    ON lower(a.area_code) = lower(regexp_replace(p.area, '^\s+|\s+$', '', 'g')) AND a.kind = 'country'
), ok AS (
  SELECT * FROM z WHERE secs IS NOT NULL AND types IS NOT NULL
    AND len(list_filter(types, lambda t: t.data IS NULL OR len(t.data) <> len(secs))) = 0
), t AS (
  SELECT fetch_id, fetched_at, country, secs, unnest(types) AS ty FROM ok
), pts AS (
  SELECT fetch_id, fetched_at, country, ty.name AS production_type,
         unnest(secs) AS s, unnest(ty.data) AS v FROM t
), kept AS (
  SELECT country, production_type, to_timestamp(s) AS instant, v FROM (
    SELECT *, row_number() OVER (PARTITION BY country, production_type, s ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM pts WHERE v IS NOT NULL AND NOT isnan(v)) WHERE rn = 1
), hr AS (
  SELECT country, production_type, date_trunc('hour', instant) AS ts, avg(v) AS mw,
         CAST(count(*) AS INTEGER) AS n_values
  FROM kept GROUP BY ALL
), sp AS (
  SELECT country, production_type, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
  FROM hr GROUP BY country, production_type
)
SELECT sp.country, sp.production_type, sp.ts, hr.mw, CAST(coalesce(hr.n_values, 0) AS INTEGER) AS n_values
FROM sp LEFT JOIN hr USING (country, production_type, ts)
