"""Usual weather for the season, from quantile sketches that are stored per month and merged on demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.weather import archive_snapshot
from gridcast.session import scratch_path
from gridcast.sources.schemas import WEATHER_MEASURES
from gridcast.sources.tables import read_table

#: Size of a sketch. It holds up to so many values as they are; beyond, ranks are off by about 0.1 % of the values.
SKETCH_SIZE = 4_096

#: Shares of the values below the low, middle and high value.
LEVELS = {"low": 0.05, "middle": 0.5, "high": 0.95}


def monthly_summaries(snapshot: DataFrame, sites: DataFrame) -> DataFrame:
    """(region, measure, hour, n_values, sketch, first_day): one row per region, measure, hour of day and calendar month of a year."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in WEATHER_MEASURES]))
    return (snapshot.drop("region").join(sites.select("site_id", "region"), "site_id")
            .select("region", F.hour("ts").alias("hour"), F.trunc(F.to_date("ts"), "month").alias("first_day"), values.alias("v"))
            .where("v.value is not null").groupBy("region", F.col("v.measure").alias("measure"), "hour", "first_day")
            .agg(F.count("*").alias("n_values"), F.kll_sketch_agg_double("v.value", SKETCH_SIZE).alias("sketch"))
            .select("region", "measure", "hour", "n_values", "sketch", "first_day"))


def normals(summaries: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """Low, middle and high value per region, measure, month of the year and hour, pooled over the chosen months.

    Only summaries are read, never the values behind them.
    """
    if first_month is not None:
        summaries = summaries.where(F.col("first_day") >= F.lit(first_month))
    if last_month is not None:
        summaries = summaries.where(F.col("first_day") <= F.lit(last_month))
    merged = summaries.groupBy("region", "measure", F.month("first_day").alias("month"), "hour").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("region", "measure", "month", "hour", "n_values", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(level)).alias(name) for name, level in LEVELS.items()])


def weather_normals(spark: SparkSession, folder: str, first_month: dt.date | None = None,
                    last_month: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Which weather is usual per region, month of the year and hour of day.

    The months' summaries are written to ``store``, by default a new folder
    under the checkpoint folder; :func:`normals` answers any other range of months from there.
    """
    store = store or scratch_path(spark, "normals")
    summaries = monthly_summaries(archive_snapshot(spark, folder), read_table(spark, folder, "weather_sites"))
    summaries.repartition("first_day").write.partitionBy("first_day").parquet(store)
    return normals(spark.read.schema(summaries.schema).parquet(store), first_month, last_month)
