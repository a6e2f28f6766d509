"""The nightly job: merge new fetches, then rebuild every zone's hourly weather and price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.quality import input_audit
from gridcast.plans import market, weather
from gridcast.plans.features import per_zone
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import read_table
from gridcast.streaming.archive_refresh import merge_archive, payload_archive_rows, refresh_archive

NIGHTLY_COLUMNS = ["zone", "ts", "source", "temperature", "wind_speed", "sunshine_min", "gti", "gti_weighted",
                   "wind_weighted", "sunshine_weighted", "price"]


def merged_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The stored archive with all fetched history merged in, without writing it."""
    return merge_archive(read_table(spark, folder, "weather_archive"),
                         payload_archive_rows(read_table(spark, folder, "weather_payloads"),
                                              read_table(spark, folder, "weather_sites")))


def current_weather(spark: SparkSession, folder: str, archive: DataFrame) -> DataFrame:
    """National history of a merged ``archive`` stitched to the forecast; years
    without region weights take those of the latest earlier year."""
    history = weather.build_national_history(archive, read_table(spark, folder, "weather_sites"),
                                             read_table(spark, folder, "region_weights"), "latest")
    return weather.build_stitched(history, weather.forecast_series(spark, folder, "latest"))


def zone_hours(series: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per zone of ``prices`` and hour found in the weather ``series`` or in the zone's prices."""
    return (per_zone(series.withColumn("sunshine_min", F.col("sunshine_s") / 60), prices)
            .join(prices.select("zone", "ts", "price"), ["zone", "ts"], "full").select(*NIGHTLY_COLUMNS))


def current_zone_hours(spark: SparkSession, folder: str, archive: DataFrame | None = None) -> DataFrame:
    """Hourly weather and price of every zone that has prices."""
    archive = merged_archive(spark, folder) if archive is None else archive
    return zone_hours(materialize(current_weather(spark, folder, archive)),
                      materialize(market.hourly_prices(spark, folder)))


def nightly_refresh(spark: SparkSession, folder: str, start_date: dt.date | None = None,
                    end_date: dt.date | None = None, output: str | None = None,
                    archive_store: str | None = None) -> DataFrame:
    """Merge new fetches into the archive and rebuild the hourly table of every zone.

    Written under ``output`` (by default a new folder under the checkpoint
    folder): the merged ``archive``, the ``features`` that are returned, an
    ``audit`` of the inputs, and the ``rejects``. ``start_date`` and
    ``end_date`` (UTC, both included) choose rows and change none. With the
    same ``archive_store`` every night, the archive there is kept and only months with new rows are written.
    """
    output = output or scratch_path(spark, "nightly")
    stored, payloads, sites = (read_table(spark, folder, t) for t in ("weather_archive", "weather_payloads",
                                                                       "weather_sites"))
    archive = refresh_archive(spark, stored, payloads, sites, archive_store or f"{output}/archive")
    table = current_zone_hours(spark, folder, archive)
    day = F.to_date("ts")
    if start_date is not None:
        table = table.where(day >= F.lit(start_date))
    if end_date is not None:
        table = table.where(day <= F.lit(end_date))
    table.write.parquet(f"{output}/features")
    forecast = weather.decoded_forecast_rows(spark, folder).where(F.col("ts").isNotNull())
    prices = market.hourly_prices(spark, folder).where(F.col("price").isNotNull())
    audits = (input_audit(stored, "weather_archive", "site_id")
              .unionByName(input_audit(forecast, "weather_forecast", "site_id"))
              .unionByName(input_audit(prices, "prices", "zone")))
    audits.write.parquet(f"{output}/audit")
    market.payload_rejects(spark, folder).write.parquet(f"{output}/rejects")
    return spark.read.parquet(f"{output}/features")
