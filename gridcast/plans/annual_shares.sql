-- Annual-share sheets: rows 2+, columns 0-2 complete, year a whole number >= 2015, one row per category.
WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 0 AND regexp_extract(workbook, '([^/\\]*)$', 1) LIKE 'annual_shares%'
           AND "row" >= 2 AND col BETWEEN 0 AND 2),
r AS (SELECT workbook, "row",
        max(CASE WHEN col = 0 AND trim(value) <> '' THEN value END) AS c0,
        max(CASE WHEN col = 1 AND trim(value) <> '' THEN value END) AS c1,
        max(CASE WHEN col = 2 AND trim(value) <> '' THEN value END) AS c2
      FROM c GROUP BY ALL),
y AS (SELECT *, TRY_CAST(trim(c0) AS DOUBLE) AS yd FROM r WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL)
SELECT workbook, "row", CAST(yd AS INTEGER) AS year, 'load' AS category, TRY_CAST(trim(c1) AS DOUBLE) AS share
FROM y WHERE yd IS NOT NULL AND yd = floor(yd) AND yd >= 2015
UNION ALL
SELECT workbook, "row", CAST(yd AS INTEGER), 'generation', TRY_CAST(trim(c2) AS DOUBLE)
FROM y WHERE yd IS NOT NULL AND yd = floor(yd) AND yd >= 2015
