"""Which hours of the national weather series each daily refresh adds or revises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.weather import build_national_history
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import _exists, read_archive_by_hour, read_table
from gridcast.sources.weather_payloads import classify_weather_payloads, weather_rejects
from gridcast.streaming.archive_refresh import payload_archive_rows
from gridcast.streaming.monthly_archive import MonthlyArchive

CHANGES = """refresh_date date, ts timestamp, n_added long, n_revised long, temperature double, wind_speed double,
             sunshine_s double, gti double, sunshine_weighted double, gti_weighted double, wind_weighted double"""
COLUMNS = ["refresh_date", "ts", "n_added", "n_revised", "temperature", "wind_speed", "sunshine_s", "gti",
           "sunshine_weighted", "gti_weighted", "wind_weighted"]


def changed_hours(archive: MonthlyArchive, day: dt.date, sites: DataFrame, weights: DataFrame) -> DataFrame:
    """National values, after the merge of ``day``, of the hours in which it added or revised a site's row."""
    hours = materialize(archive.changes(day).groupBy("ts").agg(F.count_if("added").alias("n_added"),
                                                               F.count_if("revised").alias("n_revised")))
    months = {r[0] for r in hours.select(F.trunc(F.to_date("ts"), "month")).distinct().collect()}
    rows = archive.read(day, months).join(hours, "ts", "left_semi")
    return build_national_history(rows, sites, weights).join(hours, "ts").withColumn("refresh_date", F.lit(day))


def _add_day(rows: DataFrame, day: dt.date, path: str) -> None:
    """Append a day's ``rows``, few enough for one file, unless the table at ``path`` has that day."""
    spark = rows.sparkSession
    if not (_exists(spark, path) and spark.read.parquet(path).where(F.col("refresh_date") == F.lit(day)).head(1)):
        rows.repartition(1).write.mode("append").parquet(path)


def national_weather_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The national hours that each daily refresh added or revised, with their values after it.

    ``store`` (by default a new folder under the checkpoint folder) keeps the
    ``archive`` by month with a version per refresh day, the ``changes`` that are
    returned and the ``rejects``. A later run merges only days that are not there yet, and one that stopped
    halfway goes on where it was. Repeated runs change nothing.
    """
    store = store or scratch_path(spark, "national-changes")
    archive = MonthlyArchive(spark, f"{store}/archive")
    payloads = read_table(spark, folder, "weather_payloads")
    sites, weights = read_table(spark, folder, "weather_sites"), read_table(spark, folder, "region_weights")
    changes, rejects = f"{store}/changes", f"{store}/rejects"
    merged = archive.merged_days()
    if not merged:
        archive.merge(read_archive_by_hour(spark, folder))
    reported = ({r[0] for r in spark.read.parquet(changes).select("refresh_date").distinct().collect()}
                if _exists(spark, changes) else set())
    day = F.to_date("fetched_at")
    for (date,) in sorted(payloads.select(day).distinct().collect()):
        new = payloads.where((day == F.lit(date)) & (F.col("endpoint") == "archive"))
        if date not in merged:
            archive.merge(payload_archive_rows(new, sites), date)
        if date not in reported:
            _add_day(weather_rejects(classify_weather_payloads(new)).withColumn("refresh_date", F.lit(date)), date, rejects)
            _add_day(changed_hours(archive, date, sites, weights).select(*COLUMNS), date, changes)
    return spark.read.schema(CHANGES).parquet(changes) if _exists(spark, changes) else spark.createDataFrame([], CHANGES)
