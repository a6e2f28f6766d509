-- Hourly zone prices on ISO weekday 1 (Monday), with the day name.
WITH hp AS (__HOURLY_PRICES__)
SELECT zone, ts, price, n_values, dayname(ts) AS weekday FROM hp WHERE isodow(ts) = 1
