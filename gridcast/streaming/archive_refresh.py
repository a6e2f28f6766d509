"""Merge fetched history payloads into the site archive, newest fetch winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.weather import ARCHIVE_COLUMNS, build_archive_rows, build_archive_snapshot
from gridcast.sources.schemas import WEATHER_ARCHIVE, WEATHER_PAYLOADS
from gridcast.sources.weather_payloads import classify_weather_payloads, explode_weather, weather_rejects
from gridcast.streaming.logs import append_batch, read_log, run_stream
from gridcast.streaming.monthly_archive import MonthlyArchive

REJECT_COLUMNS = ["fetch_id", "endpoint", "status", "fetched_at", "reason"]


def payload_archive_rows(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Archive-shaped rows of decodable history payloads: batch_id = fetch_id,
    api_call_ts = fetched_at, coordinates and region from the site table. Rows
    whose hour cannot be read are left out."""
    classified = classify_weather_payloads(payloads.where(F.col("endpoint") == "archive"))
    rows = build_archive_rows(explode_weather(classified, "archive").where(F.col("ts").isNotNull()), sites)
    site_coords = sites.select("site_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    return (rows.join(site_coords, "site_id", "left")
            .withColumn("lat", F.col("_lat")).withColumn("lon", F.col("_lon"))
            .withColumn("batch_id", F.col("fetch_id"))
            .select(*ARCHIVE_COLUMNS))


def merge_archive(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Archive plus new rows, one row per (site_id, ts) keeping the latest
    api_call_ts, then highest batch_id. Old rows are never evicted, and merging
    rows already merged changes nothing.

    All rows of an hour come into one partition, so one shuffle serves this
    ranking and any means per hour that follow. Rows are sorted only after it.
    """
    return build_archive_snapshot(archive.select(*ARCHIVE_COLUMNS)
                                  .unionByName(new_rows.select(*ARCHIVE_COLUMNS)).repartition("ts"))


def refresh_archive(spark: SparkSession, archive: DataFrame, payloads: DataFrame,
                    sites: DataFrame, output: str, rejects_output: str | None = None) -> DataFrame:
    """Merge all decodable history payloads into the monthly archive at ``output``; the merged archive.

    A new archive starts from ``archive``. One that exists already goes on from
    its own rows, and only months with new rows are written. The rejected payloads go to ``rejects_output``.
    """
    if rejects_output:
        weather_rejects(classify_weather_payloads(payloads.where(F.col("endpoint") == "archive"))) \
            .write.mode("errorifexists").parquet(rejects_output)
    months = MonthlyArchive(spark, output)
    if not months.merged_days():
        months.merge(archive)
    months.merge(payload_archive_rows(payloads, sites))
    return months.read()


def stream_archive_refresh(spark: SparkSession, landing: str, sites: DataFrame, log_path: str,
                           rejects_path: str, checkpoint: str, max_files: int = 1,
                           available_now: bool = True):
    """Stream payload files from ``landing`` into an archive log.

    Each micro-batch appends its decoded history rows to ``log_path`` and its
    rejects to ``rejects_path``; progress is kept in ``checkpoint``. The current
    archive is :func:`current_archive` of the base archive and the log.
    """
    sites = sites.select("site_id", "region", "lat", "lon")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(payload_archive_rows(batch, sites), log_path, batch_id)
        append_batch(weather_rejects(classify_weather_payloads(
            batch.where(F.col("endpoint") == "archive"))), rejects_path, batch_id)

    reader = (spark.readStream.schema(WEATHER_PAYLOADS)
              .option("maxFilesPerTrigger", max_files).parquet(landing))
    return run_stream(reader, handle, checkpoint, available_now)


def current_archive(spark: SparkSession, archive: DataFrame, log_path: str) -> DataFrame:
    """The base archive merged with every logged batch."""
    return merge_archive(archive, read_log(spark, log_path, WEATHER_ARCHIVE))


def archive_refresh(spark: SparkSession, folder: str, output: str | None = None,
                    rejects_output: str | None = None) -> DataFrame:
    """Merge the stored history payloads into the stored archive, month by month.

    The archive at ``output`` and the rejected payloads are by default new
    folders under the session's checkpoint folder; the merged archive is
    returned. Running again with the same ``output`` writes only months with new rows.
    """
    from gridcast.session import scratch_path
    from gridcast.sources.tables import read_archive_by_hour, read_table
    output = output or scratch_path(spark, "archive-version")
    rejects_output = rejects_output or scratch_path(spark, "archive-rejects")
    return refresh_archive(spark, read_archive_by_hour(spark, folder),
                           read_table(spark, folder, "weather_payloads"),
                           read_table(spark, folder, "weather_sites"), output, rejects_output)
