-- Weather of the merged archive and latest forecasts beside the price, per zone with prices and hour. A year without
-- region weights takes those of the latest earlier year that has some.
WITH merged AS (__ARCHIVE_REFRESH__),
years AS (SELECT CAST(y AS INTEGER) AS y, max(year) AS used FROM range(1900, 2101) r(y) JOIN region_weights ON year <= y GROUP BY ALL),
weights AS (SELECT y AS year, region, sun_weight, wind_weight FROM years JOIN region_weights ON year = used),
s AS (WITH weather_archive AS (SELECT * FROM merged), region_weights AS (SELECT * FROM weights)
      SELECT * FROM (__STITCH_HISTORY_FORECAST__)),
p AS (__HOURLY_PRICES__),
zs AS (SELECT zone, s.* FROM (SELECT DISTINCT zone FROM p WHERE price IS NOT NULL), s)
SELECT zone, ts, source, temperature, wind_speed, sunshine_s / 60 AS sunshine_min, gti, gti_weighted, wind_weighted,
       sunshine_weighted, price
FROM zs FULL JOIN p USING (zone, ts)
