"""Decode raw weather service responses into site-hour rows.

A stored payload row is one HTTP attempt. Decoding is pure Catalyst:
``from_json`` with a declared body schema, a validity check, then one
``inline(arrays_zip(...))`` generator that turns the parallel hourly arrays
into rows. Payloads that cannot be decoded are classified by
:func:`classify_weather_payloads` so they can be listed as rejects instead of
failing the job or disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timefmt import parse_hour_text
from gridcast.sources.schemas import WEATHER_BODY, WEATHER_REQUIRED
from gridcast.sources.tables import keep_rows

# Output names of the hourly arrays of a weather body.
HOURLY_FIELDS = {
    "temperature_2m": "temperature",
    "wind_speed_100m": "wind_speed",
    "wind_speed_80m": "wind_speed_80m",
    "wind_speed_120m": "wind_speed_120m",
    "sunshine_duration": "sunshine_s",
    "global_tilted_irradiance": "gti",
}


def _json_object(body: Column, parsed: Column) -> Column:
    """True when ``body`` is a JSON object. The second parse runs only for
    bodies whose declared fields all failed to parse."""
    return (F.when(parsed.isNull(), F.lit(False))
            .when(parsed["hourly"].isNotNull() | parsed["latitude"].isNotNull(), F.lit(True))
            .otherwise(F.json_object_keys(body).isNotNull()))


def _arrays_consistent(hourly: Column, required: tuple[str, ...]) -> Column:
    n = F.size(hourly["time"])
    ok = hourly.isNotNull() & hourly["time"].isNotNull()
    for field in required:
        ok = ok & hourly[field].isNotNull() & (F.size(hourly[field]) == n)
    return F.coalesce(ok, F.lit(False))


def classify_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body struct) and ``reason`` (NULL when decodable).

    Reasons, first that applies: ``no_response`` (no status), ``http_error``
    (status other than 200), ``bad_json`` (body is not a JSON object),
    ``length_mismatch`` (a required hourly array is missing or its length
    differs from ``time``). The required arrays depend on the endpoint.
    """
    parsed = F.from_json(F.col("body"), WEATHER_BODY)
    hourly = F.col("parsed.hourly")
    consistent = F.when(F.col("endpoint") == "archive",
                        _arrays_consistent(hourly, WEATHER_REQUIRED["archive"])) \
                  .when(F.col("endpoint") == "forecast",
                        _arrays_consistent(hourly, WEATHER_REQUIRED["forecast"])) \
                  .otherwise(F.lit(False))
    return (payloads
            .withColumn("parsed", F.when(F.col("status") == 200, parsed))
            .withColumn("reason",
                        F.when(F.col("status").isNull(), F.lit("no_response"))
                        .when(F.col("status") != 200, F.lit("http_error"))
                        .when(~_json_object(F.col("body"), F.col("parsed")), F.lit("bad_json"))
                        .when(~consistent, F.lit("length_mismatch"))))


def explode_weather(classified: DataFrame, endpoint: str) -> DataFrame:
    """One row per (fetch_id, array position) of decodable payloads of ``endpoint``.

    Output: fetch_id, pos, site_id, requested_lat, requested_lon, fetched_at,
    the body's scalar fields (lat_api, lon_api, elevation, generationtime_ms),
    ts and the endpoint's measures. Repeated payload rows are not removed here.
    """
    required = WEATHER_REQUIRED[endpoint]
    # sequence() counts down when the end lies before the start, so empty arrays need their own case.
    hours = F.size("parsed.hourly.time")
    positions = F.when(hours > 0, F.sequence(F.lit(0), hours - 1)).otherwise(F.array().cast("array<int>"))
    arrays = [positions.alias("pos"),
              F.col("parsed.hourly.time").alias("time_text")]
    arrays += [F.col(f"parsed.hourly.{name}").alias(HOURLY_FIELDS[name]) for name in required]
    rows = (keep_rows(classified.where(F.col("endpoint") == endpoint), F.col("reason").isNull())
            .select("fetch_id", "site_id", "requested_lat", "requested_lon", "fetched_at",
                    F.col("parsed.latitude").alias("lat_api"),
                    F.col("parsed.longitude").alias("lon_api"),
                    F.col("parsed.elevation").alias("elevation"),
                    F.col("parsed.generationtime_ms").alias("generationtime_ms"),
                    F.inline(F.arrays_zip(*arrays))))
    measures = [HOURLY_FIELDS[name] for name in required]
    return rows.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "site_id", "requested_lat",
        "requested_lon", "fetched_at", "lat_api", "lon_api", "elevation", "generationtime_ms",
        parse_hour_text(F.col("time_text")).alias("ts"),
        *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in measures])


def hub_height_wind(w80: Column, w120: Column) -> Column:
    """100 m wind as the mean of the 80 m and 120 m winds, or whichever exists."""
    return F.coalesce((w80 + w120) / 2, w80, w120)


def weather_rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected (fetch_id) with its reason."""
    return (keep_rows(classified, F.col("reason").isNotNull())
            .select("fetch_id", "endpoint", "status", "fetched_at", "reason")
            .dropDuplicates(["fetch_id"]))
