-- Each region's weighted sun and wind per hour, weights by UTC year, missing weight 0.
WITH r AS (__REGION_HOURLY_MEANS__)
SELECT r.region, r.ts, coalesce(w.sun_weight, 0) AS sun_weight, coalesce(w.wind_weight, 0) AS wind_weight,
       sunshine_s * coalesce(w.sun_weight, 0) AS sunshine_weighted,
       gti * coalesce(w.sun_weight, 0) AS gti_weighted,
       wind_speed * coalesce(w.wind_weight, 0) AS wind_weighted
FROM r LEFT JOIN region_weights w ON w.year = year(r.ts) AND w.region = r.region
