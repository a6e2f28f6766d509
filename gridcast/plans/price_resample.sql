-- Mean zone price per day, week, month and year, with empty periods between first and last kept.
WITH hp AS (SELECT * FROM (__HOURLY_PRICES__) WHERE price IS NOT NULL),
per AS (
  SELECT zone, 'day' AS freq, CAST(ts AS DATE) AS period_end, price FROM hp
  UNION ALL SELECT zone, 'week', CAST(date_trunc('week', ts) AS DATE) + 6, price FROM hp
  UNION ALL SELECT zone, 'month', last_day(CAST(ts AS DATE)), price FROM hp
  UNION ALL SELECT zone, 'year', make_date(year(ts), 12, 31), price FROM hp
), agg AS (
  SELECT zone, freq, period_end, avg(price) AS price, count(price) AS n_hours FROM per GROUP BY ALL
), b AS (SELECT zone, freq, min(period_end) AS lo, max(period_end) AS hi FROM agg GROUP BY ALL),
sp AS (
  SELECT zone, freq, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period_end FROM b WHERE freq = 'day'
  UNION ALL SELECT zone, freq, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) FROM b WHERE freq = 'week'
  UNION ALL SELECT zone, freq, last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) FROM b WHERE freq = 'month'
  UNION ALL SELECT zone, freq, make_date(CAST(unnest(generate_series(year(lo), year(hi))) AS INTEGER), 12, 31) FROM b WHERE freq = 'year'
)
SELECT sp.zone, sp.freq, sp.period_end, agg.price, coalesce(agg.n_hours, 0) AS n_hours
FROM sp LEFT JOIN agg USING (zone, freq, period_end)
