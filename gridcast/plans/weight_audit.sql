-- Per year in the weights or the archive: weight sums, regions with weights, and coverage.
WITH w AS (
  SELECT year, coalesce(sum(sun_weight), 0) AS sun_sum, coalesce(sum(wind_weight), 0) AS wind_sum,
         count(DISTINCT CASE WHEN sun_weight IS NOT NULL THEN region END) AS n_sun_regions,
         count(DISTINCT CASE WHEN wind_weight IS NOT NULL THEN region END) AS n_wind_regions
  FROM region_weights GROUP BY year
), y AS (SELECT DISTINCT CAST(year(ts) AS INTEGER) AS year FROM weather_archive)
SELECT coalesce(w.year, y.year) AS year, coalesce(sun_sum, 0) AS sun_sum, coalesce(wind_sum, 0) AS wind_sum,
       coalesce(n_sun_regions, 0) AS n_sun_regions, coalesce(n_wind_regions, 0) AS n_wind_regions,
       w.year IS NOT NULL AS covered
FROM w FULL JOIN y ON w.year = y.year
