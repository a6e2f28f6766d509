-- Market price and naive stand-ins per hour of each zone's evaluation week.
SELECT zone, ts, price AS market, naive_24, naive_168 FROM (__EVALUATION_ROWS__)
