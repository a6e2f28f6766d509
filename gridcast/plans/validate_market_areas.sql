-- Requested area texts checked against the known areas (trimmed, case-insensitive).
SELECT r.area AS requested, a.area_code, a.area_name, a.kind,
       a.area_code IS NOT NULL AS accepted,
       coalesce(r.area = a.area_code, false) AS exact,
       r.n AS n_payloads
FROM (SELECT area, count(*) AS n FROM market_payloads GROUP BY area) r
LEFT JOIN market_areas a ON lower(a.area_code) = lower(regexp_replace(r.area, '^\s+|\s+$', '', 'g'))
