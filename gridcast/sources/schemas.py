"""Declared schemas of every stored table and of the raw API payload bodies.

Nothing is inferred: readers pass these to ``spark.read.schema`` and
``from_json`` so that a drifting upstream shows up as NULLs or rejects, never
as a silently different table.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


D, L, S, T, I = DoubleType(), LongType(), StringType(), TimestampType(), IntegerType()

WEATHER_SITES = _struct(("site_id", L), ("region", S), ("site_name", S), ("lat", D), ("lon", D),
                        ("active_since", DateType()))

REGION_WEIGHTS = _struct(("year", I), ("region", S), ("sun_weight", D), ("wind_weight", D))

WEATHER_ARCHIVE = _struct(("site_id", L), ("region", S), ("lat", D), ("lon", D), ("ts", T),
                          ("temperature", D), ("wind_speed", D), ("sunshine_s", D), ("gti", D),
                          ("lat_api", D), ("lon_api", D), ("elevation", D),
                          ("generationtime_ms", D), ("api_call_ts", T), ("batch_id", L))

WEATHER_PAYLOADS = _struct(("fetch_id", L), ("site_id", L), ("endpoint", S),
                           ("requested_lat", D), ("requested_lon", D),
                           ("start_date", DateType()), ("end_date", DateType()),
                           ("fetched_at", T), ("status", I), ("body", S))

MARKET_PAYLOADS = _struct(("fetch_id", L), ("endpoint", S), ("area", S),
                          ("start_date", DateType()), ("end_date", DateType()),
                          ("fetched_at", T), ("status", I), ("body", S))

MARKET_AREAS = _struct(("area_code", S), ("area_name", S), ("kind", S))

SCENARIOS = _struct(("scenario_id", S), ("sun_scale", D), ("wind_factor", D), ("start_ts", T))

WORKBOOK_CELLS = _struct(("workbook", S), ("sheet", I), ("row", I), ("col", I), ("value", S))

WORKBOOK_FILES = _struct(("workbook", S), ("content", BinaryType()))

TABLES = {
    "weather_sites": WEATHER_SITES,
    "region_weights": REGION_WEIGHTS,
    "weather_archive": WEATHER_ARCHIVE,
    "weather_payloads": WEATHER_PAYLOADS,
    "market_payloads": MARKET_PAYLOADS,
    "market_areas": MARKET_AREAS,
    "scenarios": SCENARIOS,
    "workbook_cells": WORKBOOK_CELLS,
    "workbook_files": WORKBOOK_FILES,
}

# Measures of a weather reading; NaN in these means "missing".
WEATHER_MEASURES = ("temperature", "wind_speed", "sunshine_s", "gti")

# Body of a weather service response (history and forecast share one schema;
# the wind fields present depend on the endpoint).
WEATHER_BODY = StructType([
    StructField("latitude", D), StructField("longitude", D),
    StructField("elevation", D), StructField("generationtime_ms", D),
    StructField("utc_offset_seconds", L), StructField("timezone", S),
    StructField("hourly", _struct(
        ("time", ArrayType(S)),
        ("temperature_2m", ArrayType(D)),
        ("wind_speed_100m", ArrayType(D)),
        ("wind_speed_80m", ArrayType(D)),
        ("wind_speed_120m", ArrayType(D)),
        ("sunshine_duration", ArrayType(D)),
        ("global_tilted_irradiance", ArrayType(D)),
    )),
])

# Required hourly arrays per weather endpoint, besides ``time``.
WEATHER_REQUIRED = {
    "archive": ("temperature_2m", "wind_speed_100m", "sunshine_duration",
                "global_tilted_irradiance"),
    "forecast": ("temperature_2m", "wind_speed_80m", "wind_speed_120m", "sunshine_duration",
                 "global_tilted_irradiance"),
}

PRICE_BODY = _struct(("unix_seconds", ArrayType(L)), ("price", ArrayType(D)),
                     ("unit", S), ("license_info", S), ("deprecated", BooleanType()))

GENERATION_BODY = _struct(
    ("unix_seconds", ArrayType(L)),
    ("production_types", ArrayType(_struct(("name", S), ("data", ArrayType(D))))),
)
