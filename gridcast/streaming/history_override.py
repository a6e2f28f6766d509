"""Stream refresh payloads so late observed history replaces forecast hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.weather import build_national_forecast, build_national_history, build_stitched
from gridcast.session import materialize
from gridcast.sources.schemas import WEATHER_ARCHIVE, WEATHER_PAYLOADS
from gridcast.sources.weather_payloads import classify_weather_payloads, explode_weather
from gridcast.streaming.archive_refresh import merge_archive, payload_archive_rows
from gridcast.streaming.logs import append_batch, arriving_files, read_log, run_stream
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField, StructType,
                               TimestampType)

OUTPUT_COLUMNS = ["ts", "source", "temperature", "wind_speed", "sunshine_s", "gti", "sun_weight",
                  "wind_weight", "sunshine_weighted", "gti_weighted", "wind_weighted"]

FORECAST_ROWS = StructType([StructField(n, t) for n, t in [
    ("fetch_id", LongType()), ("pos", IntegerType()), ("site_id", LongType()),
    ("requested_lat", DoubleType()), ("requested_lon", DoubleType()),
    ("fetched_at", TimestampType()), ("lat_api", DoubleType()), ("lon_api", DoubleType()),
    ("elevation", DoubleType()), ("generationtime_ms", DoubleType()), ("ts", TimestampType()),
    ("temperature", DoubleType()), ("wind_speed_80m", DoubleType()),
    ("wind_speed_120m", DoubleType()), ("sunshine_s", DoubleType()), ("gti", DoubleType())]])


def stream_weather_refresh(spark: SparkSession, landing: str, sites: DataFrame, history_log: str,
                           forecast_log: str, checkpoint: str, max_files: int | None = 1,
                           available_now: bool = True):
    """Stream weather payload files: history rows to one log, forecast rows to another.

    ``max_files`` files make a batch, or with None all that have arrived.
    """
    sites = sites.select("site_id", "region", "lat", "lon")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(payload_archive_rows(batch, sites), history_log, batch_id)
        forecast = explode_weather(classify_weather_payloads(
            batch.where(F.col("endpoint") == "forecast")), "forecast")
        append_batch(forecast.select(*FORECAST_ROWS.fieldNames()), forecast_log, batch_id)

    return run_stream(arriving_files(spark, WEATHER_PAYLOADS, landing, max_files), handle, checkpoint, available_now)


def current_national_series(spark: SparkSession, archive: DataFrame, sites: DataFrame,
                            weights: DataFrame, history_log: str, forecast_log: str) -> DataFrame:
    """The stitched national series from the base archive and both logs.

    History is the archive merged with all logged history rows; every hour
    that has observed history carries the history row, whichever arrived
    first, and other hours carry the latest forecast. The history is computed
    at once, so that only forecasts for the other hours have to be ranked.
    """
    archive_now = merge_archive(archive, read_log(spark, history_log, WEATHER_ARCHIVE))
    history = materialize(build_national_history(archive_now, sites, weights))
    ahead = read_log(spark, forecast_log, FORECAST_ROWS).join(F.broadcast(history.select("ts")), "ts", "left_anti")
    forecast = build_national_forecast(ahead.repartition("site_id", "ts"), sites, weights)
    return build_stitched(history, forecast).select(*OUTPUT_COLUMNS)
