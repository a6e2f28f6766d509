-- Hourly zone prices with Europe/Berlin wall-clock time, date and UTC offset.
WITH hp AS (__HOURLY_PRICES__)
SELECT zone, ts, price, timezone('Europe/Berlin', ts) AS local_ts,
       CAST(timezone('Europe/Berlin', ts) AS DATE) AS local_date,
       CAST(date_diff('hour', CAST(ts AS TIMESTAMP), timezone('Europe/Berlin', ts)) AS INTEGER) AS utc_offset_h
FROM hp
