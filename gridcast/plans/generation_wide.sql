-- Hourly generation pivoted to one column per known production type.
WITH g AS (__HOURLY_GENERATION__)
SELECT country, ts,
  max(mw) FILTER (WHERE production_type = 'Solar') AS solar,
  max(mw) FILTER (WHERE production_type = 'Wind onshore') AS wind_onshore,
  max(mw) FILTER (WHERE production_type = 'Wind offshore') AS wind_offshore,
  max(mw) FILTER (WHERE production_type = 'Hydro run-of-river') AS hydro_run_of_river,
  max(mw) FILTER (WHERE production_type = 'Biomass') AS biomass,
  max(mw) FILTER (WHERE production_type = 'Fossil gas') AS fossil_gas,
  max(mw) FILTER (WHERE production_type = 'Hard coal') AS hard_coal,
  max(mw) FILTER (WHERE production_type = 'Load') AS load
FROM g GROUP BY country, ts
