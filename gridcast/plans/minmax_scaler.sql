-- Min-max scaling of the model columns fitted on rows before the default origin (last market refresh day minus 8 days).
WITH mt AS (__PREPARE_MODEL_TABLE__),
o AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 8 DAY AS origin FROM market_payloads),
f AS (SELECT min(gti_weighted) AS a1, max(gti_weighted) - min(gti_weighted) AS b1,
             min(wind_weighted) AS a2, max(wind_weighted) - min(wind_weighted) AS b2,
             min(is_weekend) AS a3, max(is_weekend) - min(is_weekend) AS b3,
             min(price_winsorized) AS a4, max(price_winsorized) - min(price_winsorized) AS b4
      FROM mt, o WHERE ts < o.origin)
SELECT ts,
  CASE WHEN gti_weighted IS NULL THEN NULL WHEN coalesce(b1, 0) = 0 THEN 0.0 ELSE (gti_weighted - a1) / b1 END AS gti_weighted_s,
  CASE WHEN wind_weighted IS NULL THEN NULL WHEN coalesce(b2, 0) = 0 THEN 0.0 ELSE (wind_weighted - a2) / b2 END AS wind_weighted_s,
  CASE WHEN is_weekend IS NULL THEN NULL WHEN coalesce(b3, 0) = 0 THEN 0.0 ELSE (is_weekend - a3) / b3 END AS is_weekend_s,
  CASE WHEN price_winsorized IS NULL THEN NULL WHEN coalesce(b4, 0) = 0 THEN 0.0 ELSE (price_winsorized - a4) / b4 END AS price_winsorized_s
FROM mt, f
