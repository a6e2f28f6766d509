"""Weather jobs: archive state, payload decoding, and the national series.

Each public job takes ``(spark, folder)`` plus keyword parameters, reads the
stored tables of ``folder`` and returns a lazy DataFrame. The ``build_*``
functions hold the logic on DataFrames so that tests, streams and other jobs
can reuse it on any input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.dedup import keep_first, keep_latest
from gridcast.operators.rollup import (attach_region, attach_weights, national_rollup,
                                       region_hourly_means, weighted_features)
from gridcast.session import scratch_path
from gridcast.sources.schemas import WEATHER_ARCHIVE
from gridcast.sources.tables import read_archive_by_hour, read_table, with_nan_as_null
from gridcast.sources.weather_payloads import (classify_weather_payloads, explode_weather,
                                               hub_height_wind, weather_rejects)
from gridcast.streaming.monthly_archive import MonthlyArchive

ARCHIVE_COLUMNS = [f.name for f in WEATHER_ARCHIVE.fields]
HISTORY_COLUMNS = ["ts", "temperature", "wind_speed", "sunshine_s", "gti", "sun_weight",
                   "wind_weight", "sunshine_weighted", "gti_weighted", "wind_weighted", "source"]
FORECAST_COLUMNS = ["ts", "temperature", "wind_speed", "wind_speed_80m", "wind_speed_120m",
                    "sunshine_s", "gti", "sun_weight", "wind_weight", "sunshine_weighted",
                    "gti_weighted", "wind_weighted", "source"]
STITCHED_COLUMNS = ["ts", "source", "temperature", "wind_speed", "wind_speed_80m",
                    "wind_speed_120m", "sunshine_s", "gti", "sun_weight", "wind_weight",
                    "sunshine_weighted", "gti_weighted", "wind_weighted"]


# --- archive state ---------------------------------------------------------------

def build_archive_snapshot(archive: DataFrame) -> DataFrame:
    """One row per (site_id, ts): latest api_call_ts, then highest batch_id.

    NaN measures become NULL; the winning row is kept whole.
    """
    return keep_latest(with_nan_as_null(archive), ["site_id", "ts"],
                       ["api_call_ts", "batch_id"]).select(*ARCHIVE_COLUMNS)


def archive_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the appended site archive, newest fetch winning."""
    return build_archive_snapshot(read_archive_by_hour(spark, folder))


# --- region level ----------------------------------------------------------------

def build_region_hourly_means(snapshot: DataFrame, sites: DataFrame) -> DataFrame:
    """Per (region, ts): means of non-null site values and the site count.
    Region comes from the site table."""
    return (region_hourly_means(attach_region(snapshot, sites))
            .select("region", "ts", "temperature", "wind_speed", "sunshine_s", "gti",
                    "n_sites"))


def region_hourly_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average each weather measure over a region's sites for every hour."""
    return build_region_hourly_means(archive_snapshot(spark, folder),
                                     read_table(spark, folder, "weather_sites"))


def build_regional_weighted_features(region_means: DataFrame, weights: DataFrame) -> DataFrame:
    """Each region's weighted sun and wind contribution per hour."""
    return (weighted_features(attach_weights(region_means, weights))
            .select("region", "ts", "sun_weight", "wind_weight", "sunshine_weighted",
                    "gti_weighted", "wind_weighted"))


def regional_weighted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each region's hourly sun and wind by its yearly share."""
    return build_regional_weighted_features(region_hourly_means_job(spark, folder),
                                            read_table(spark, folder, "region_weights"))


def build_regional_weather_daily(region_means: DataFrame) -> DataFrame:
    """Per (region, UTC day): means of hourly region means, sunshine in hours."""
    return (region_means.groupBy("region", F.to_date("ts").alias("day"))
            .agg(F.avg("temperature").alias("temperature"),
                 F.avg("wind_speed").alias("wind_speed"),
                 F.avg("gti").alias("gti"),
                 (F.sum("sunshine_s") / 3600.0).alias("sunshine_h"),
                 F.count(F.lit(1)).alias("n_hours")))


def regional_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather per region from the hourly region means."""
    return build_regional_weather_daily(region_hourly_means_job(spark, folder))


# --- national series ---------------------------------------------------------------

def build_national_history(snapshot: DataFrame, sites: DataFrame, weights: DataFrame,
                           missing_year: str = "zero") -> DataFrame:
    """National hourly history from deduplicated site readings."""
    regions = weighted_features(attach_weights(
        build_region_hourly_means(snapshot, sites), weights, missing_year))
    return (national_rollup(regions, ["temperature", "wind_speed", "sunshine_s", "gti"])
            .withColumn("source", F.lit("history"))
            .select(*HISTORY_COLUMNS))


def national_weather_history(spark: SparkSession, folder: str, missing_year: str = "zero",
                             archive_store: str | None = None) -> DataFrame:
    """The stored site archive as one national, region-weighted hourly series.

    Years without weights count 0, or with ``missing_year="latest"`` as the
    latest earlier year that has them. With ``archive_store``, the merged months there are read
    instead of the appended batches, which then need no ranking.
    """
    archive = MonthlyArchive(spark, archive_store).read() if archive_store else archive_snapshot(spark, folder)
    return build_national_history(archive,
                                  read_table(spark, folder, "weather_sites"),
                                  read_table(spark, folder, "region_weights"), missing_year)


def latest_forecast_rows(forecast_rows: DataFrame) -> DataFrame:
    """One forecast row per (site_id, ts): latest fetched_at, then highest fetch_id.
    Identical repeated payload rows collapse here as well."""
    return keep_latest(forecast_rows, ["site_id", "ts"], ["fetched_at", "fetch_id"])


def build_national_forecast(forecast_rows: DataFrame, sites: DataFrame, weights: DataFrame,
                            missing_year: str = "zero") -> DataFrame:
    """National hourly forecast from decoded forecast site rows.

    A region's hub-height wind is the mean of its 80 m and 120 m means.
    """
    latest = latest_forecast_rows(forecast_rows.where(F.col("ts").isNotNull()))
    regions = region_hourly_means(
        attach_region(latest, sites),
        ["temperature", "wind_speed_80m", "wind_speed_120m", "sunshine_s", "gti"])
    regions = regions.withColumn(
        "wind_speed", hub_height_wind(F.col("wind_speed_80m"), F.col("wind_speed_120m")))
    regions = weighted_features(attach_weights(regions, weights, missing_year))
    return (national_rollup(regions, ["temperature", "wind_speed", "wind_speed_80m",
                                      "wind_speed_120m", "sunshine_s", "gti"])
            .withColumn("source", F.lit("forecast"))
            .select(*FORECAST_COLUMNS))


def decoded_forecast_rows(spark: SparkSession, folder: str) -> DataFrame:
    payloads = read_table(spark, folder, "weather_payloads").where(F.col("endpoint") == "forecast")
    return explode_weather(classify_weather_payloads(payloads), "forecast")


def forecast_series(spark: SparkSession, folder: str, missing_year: str = "zero") -> DataFrame:
    """The latest site forecasts as one national, region-weighted hourly series.

    ``missing_year`` is that of ``national_weather_history``.
    """
    return build_national_forecast(decoded_forecast_rows(spark, folder),
                                   read_table(spark, folder, "weather_sites"),
                                   read_table(spark, folder, "region_weights"), missing_year)


def national_weather_forecast(spark: SparkSession, folder: str, missing_year: str = "zero",
                              rejects_output: str | None = None) -> DataFrame:
    """The national forecast series; forecast payloads that cannot be decoded are written to
    ``rejects_output``, by default a new folder under the checkpoint folder."""
    payloads = read_table(spark, folder, "weather_payloads").where(F.col("endpoint") == "forecast")
    weather_rejects(classify_weather_payloads(payloads)).write.parquet(rejects_output or scratch_path(spark, "forecast-rejects"))
    return forecast_series(spark, folder, missing_year)


def build_stitched(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast on one hourly axis; the whole history row wins
    wherever both have the hour, even when its values are NULL."""
    both = history.unionByName(forecast, allowMissingColumns=True)
    priority = F.when(F.col("source") == "history", 0).otherwise(1)
    return (keep_first(both.withColumn("_priority", priority), ["ts"], [F.col("_priority")])
            .select(*STITCHED_COLUMNS))


def stitch_history_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """National history stitched to the national forecast, history winning."""
    return build_stitched(national_weather_history(spark, folder),
                          forecast_series(spark, folder))


# --- payload decoding --------------------------------------------------------------

DECODED_HISTORY = ["fetch_id", "pos", "site_id", "fetched_at", "ts", "temperature", "wind_speed",
                   "sunshine_s", "gti"]
DECODED_FORECAST = ["fetch_id", "pos", "site_id", "fetched_at", "ts", "temperature",
                    "wind_speed_80m", "wind_speed_120m", "wind_speed", "sunshine_s", "gti"]


def _decoded(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    # Copies of a payload are dropped after decoding, so no JSON body is shuffled.
    payloads = read_table(spark, folder, "weather_payloads").where(F.col("endpoint") == endpoint)
    return explode_weather(classify_weather_payloads(payloads), endpoint).dropDuplicates(["fetch_id", "pos"])


def decode_history_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw history responses as one row per fetched site hour."""
    return _decoded(spark, folder, "archive").select(*DECODED_HISTORY)


def decode_forecast_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw forecast responses as one row per forecast site hour, with hub-height wind."""
    rows = _decoded(spark, folder, "forecast").withColumn(
        "wind_speed", hub_height_wind(F.col("wind_speed_80m"), F.col("wind_speed_120m")))
    return rows.select(*DECODED_FORECAST)


def build_archive_rows(history_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Decoded history rows in the archive's shape, with provenance."""
    return (history_rows.join(sites.select("site_id", "region"), "site_id", "left")
            .select("fetch_id", "pos", "site_id", "region",
                    F.col("requested_lat").alias("lat"), F.col("requested_lon").alias("lon"),
                    "ts", "temperature", "wind_speed", "sunshine_s", "gti", "lat_api", "lon_api",
                    "elevation", "generationtime_ms", F.col("fetched_at").alias("api_call_ts")))


def decode_archive_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """History responses with region, requested and served coordinates,
    elevation, service time and call time: the rows an archive refresh merges."""
    return build_archive_rows(_decoded(spark, folder, "archive"),
                              read_table(spark, folder, "weather_sites"))


# --- compaction ---------------------------------------------------------------------

COMPACT_COLUMNS = ["site_id", "ts", "region", "temperature", "wind_speed", "sunshine_s", "gti",
                   "api_call_ts", "batch_id", "month"]


def build_compact_archive(archive: DataFrame) -> DataFrame:
    """Deduplicated archive rows with their UTC month (first day) as partition column."""
    return (build_archive_snapshot(archive)
            .withColumn("month", F.trunc(F.to_date("ts"), "month"))
            .select(*COMPACT_COLUMNS))


def compact_archive(spark: SparkSession, folder: str, output: str | None = None,
                    archive_path: str | None = None) -> DataFrame:
    """Rewrite the appended archive as one deduplicated copy partitioned by month.

    The copy goes to ``output`` (a new folder; by default a fresh folder under
    the session's checkpoint folder) and the written copy is returned. A
    missing archive path gives an empty table of the archive schema.
    """
    from gridcast.sources.tables import read_archive, table_path
    archive = read_archive(spark, archive_path or table_path(folder, "weather_archive"))
    output = output or scratch_path(spark, "compact-archive")
    # Range partitioning on (month, site_id, ts): each task writes a contiguous
    # slice of one or two months, and a large month spreads over many tasks.
    (build_compact_archive(archive)
     .repartitionByRange("month", "site_id", "ts")
     .sortWithinPartitions("month", "site_id", "ts")
     .write.mode("errorifexists").partitionBy("month").parquet(output))
    written = spark.read.parquet(output) if _has_data(spark, output) else None
    if written is None:
        return build_compact_archive(archive)
    return written.select(*COMPACT_COLUMNS)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))
