-- Generation sheets: per column >= 1, the row-0 source name and the row-2 energy in GWh.
SELECT workbook, col, max(CASE WHEN "row" = 0 THEN value END) AS source,
       TRY_CAST(trim(max(CASE WHEN "row" = 2 THEN value END)) AS DOUBLE) AS gwh
FROM workbook_cells
WHERE sheet = 0 AND regexp_extract(workbook, '([^/\\]*)$', 1) LIKE 'generation_mix%' AND col >= 1 AND "row" IN (0, 2)
GROUP BY workbook, col
