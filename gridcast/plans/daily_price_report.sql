-- Daily zone prices with German-format text: 1234.5 -> '1.234,50 €'.
WITH hp AS (SELECT * FROM (__HOURLY_PRICES__) WHERE price IS NOT NULL),
agg AS (SELECT zone, CAST(ts AS DATE) AS day, avg(price) AS price FROM hp GROUP BY ALL),
b AS (SELECT zone, min(day) AS lo, max(day) AS hi FROM agg GROUP BY zone),
sp AS (SELECT zone, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
j AS (SELECT sp.zone, sp.day, agg.price FROM sp LEFT JOIN agg USING (zone, day)),
r AS (SELECT *, round(CAST(abs(price) AS DECIMAL(38, 10)), 2) AS cents FROM j)
SELECT zone, day, price,
       CASE WHEN price IS NULL THEN NULL ELSE
         (CASE WHEN price < 0 AND cents > 0 THEN '-' ELSE '' END)
         || translate(format('{:,.2f}', CAST(cents AS DOUBLE)), ',.', '.,') || ' €' END AS price_text
FROM r
