-- Every scenario applied from its start hour (default: last refresh day minus 7 days) with scaled envelopes.
WITH st AS (__STITCH_HISTORY_FORECAST__), pk AS (__PEAK_PROFILE_MONTHLY__), wb AS (__WIND_BAND__),
a AS (SELECT date_trunc('day', max(fetched_at)) AS as_of FROM weather_payloads),
s AS (SELECT sc.*, coalesce(start_ts, a.as_of - INTERVAL 7 DAY) AS st0 FROM scenarios sc, a),
x AS (
  SELECT s.scenario_id, st.ts, st.gti_weighted, st.wind_weighted, st0,
         s.sun_scale * pk.gti_peak AS gti_sim, s.sun_scale * st.sunshine_weighted AS sunshine_sim,
         CASE WHEN s.wind_factor = 0 THEN 0 ELSE wb.wind_min + s.wind_factor * (wb.wind_max - wb.wind_min) END AS wind_sim
  FROM s, st
  LEFT JOIN pk ON pk.month = month(st.ts) AND pk.hour = hour(st.ts)
  LEFT JOIN wb ON wb.hour = hour(st.ts)
)
SELECT scenario_id, ts, CASE WHEN ts >= st0 THEN gti_sim ELSE gti_weighted END AS gti_weighted_sc,
       CASE WHEN ts >= st0 THEN wind_sim ELSE wind_weighted END AS wind_weighted_sc,
       gti_sim, sunshine_sim, wind_sim
FROM x
