-- Per fetch batch: largest coordinate offsets and whether any row drifts by more than 0.11 degrees.
SELECT site_id, batch_id, any_value(lat) AS lat, any_value(lon) AS lon,
       max(abs(lat_api - lat)) AS max_lat_off, max(abs(lon_api - lon)) AS max_lon_off,
       bool_or(abs(coalesce(lat_api, -999) - lat) > 0.11 OR abs(coalesce(lon_api, -999) - lon) > 0.11) AS drifted
FROM weather_archive GROUP BY site_id, batch_id
