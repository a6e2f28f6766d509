"""Archive and fetch audits: freshness, fetch plans, duplicates, gaps, drift, weights.

These are the checks a daily ingest runs before trusting new data. They are
reported as tables, one row per site, batch, day or year, never printed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.quality import duplicate_counts, missing_runs, span_report
from gridcast.sources.tables import read_archive_by_hour, read_table

DRIFT_LIMIT_DEG = 0.11
MISSING_COORDINATE = -999.0


def build_site_high_water(sites: DataFrame, archive: DataFrame) -> DataFrame:
    """Per configured site: its latest stored hour (NULL if none) and distinct hours."""
    stored = archive.groupBy("site_id").agg(F.max("ts").alias("last_ts"),
                                            F.countDistinct("ts").alias("n_hours"))
    return (sites.select("site_id", "region").join(stored, "site_id", "left")
            .select("site_id", "region", "last_ts",
                    F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours")))


def site_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored hour per configured site, the start of each incremental fetch."""
    return build_site_high_water(read_table(spark, folder, "weather_sites"),
                                 read_table(spark, folder, "weather_archive"))


def default_as_of(spark: SparkSession, folder: str) -> dt.datetime:
    """The last daily refresh: midnight UTC of the latest weather payload fetch."""
    row = read_table(spark, folder, "weather_payloads").agg(
        F.date_trunc("day", F.max("fetched_at")).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("no weather payloads to take a refresh time from")
    return row["d"]


def build_backfill_plan(sites: DataFrame, archive: DataFrame, as_of, days: int = 400) -> DataFrame:
    """Next history request per site over the rolling window ending ``as_of`` - 2 days."""
    end = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 2 DAYS")
    start = end - F.make_dt_interval(F.lit(days))
    marks = build_site_high_water(sites, archive)
    fetch_from = F.when(F.col("last_ts").isNull() | (F.col("last_ts") < start), start) \
                  .otherwise(F.col("last_ts"))
    plan = (sites.select("site_id", "lat", "lon")
            .join(marks.select("site_id", "last_ts"), "site_id", "left")
            .withColumn("_from", fetch_from).withColumn("_end", end))
    return (plan.where(F.col("_from") <= F.col("_end"))
            .select("site_id", "lat", "lon", F.to_date("_from").alias("start_date"),
                    F.to_date("_end").alias("end_date")))


def backfill_plan(spark: SparkSession, folder: str, as_of=None, days: int = 400) -> DataFrame:
    """Plan the next history fetch per site: rolling window from the last stored day."""
    as_of = as_of or default_as_of(spark, folder)
    return build_backfill_plan(read_table(spark, folder, "weather_sites"),
                               read_table(spark, folder, "weather_archive"), as_of, days)


def archive_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: repeated stored hours and rows a keep-newest dedup removes."""
    counts = duplicate_counts(read_archive_by_hour(spark, folder), ["site_id"])
    return counts.withColumn("has_duplicates", F.col("n_removed") > 0)


def archive_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: missing hours between its first and last stored hour."""
    return span_report(read_table(spark, folder, "weather_archive"), ["site_id"]).select(
        "site_id", "first_ts", "last_ts", "expected_hours", "present_hours", "missing_hours")


def missing_site_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of consecutive missing hours per site inside its stored span."""
    return missing_runs(read_table(spark, folder, "weather_archive"), ["site_id"])


def build_coordinate_drift(archive: DataFrame) -> DataFrame:
    """Per (site_id, batch_id): whether the served coordinates drift from the
    requested ones by more than 0.11 degrees (a missing one always drifts)."""
    lat_off = F.abs(F.col("lat_api") - F.col("lat"))
    lon_off = F.abs(F.col("lon_api") - F.col("lon"))
    missing = F.lit(MISSING_COORDINATE)
    drift = ((F.abs(F.coalesce("lat_api", missing) - F.col("lat")) > DRIFT_LIMIT_DEG)
             | (F.abs(F.coalesce("lon_api", missing) - F.col("lon")) > DRIFT_LIMIT_DEG))
    return (archive.groupBy("site_id", "batch_id")
            .agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"),
                 F.max(lat_off).alias("max_lat_off"), F.max(lon_off).alias("max_lon_off"),
                 F.max(drift.cast("int")).cast("boolean").alias("drifted")))


def coordinate_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch batches whose served coordinates drift from the requested site."""
    return build_coordinate_drift(read_table(spark, folder, "weather_archive"))


def build_fetch_status(payloads: DataFrame) -> DataFrame:
    """Per (site_id, endpoint, UTC fetch day): attempts, successes, last status, outcome."""
    attempts = payloads.select("fetch_id", "site_id", "endpoint", "fetched_at", "status") \
                       .dropDuplicates(["fetch_id"])
    last = F.max_by(F.col("status"), F.struct("fetched_at", "fetch_id"))
    return (attempts.groupBy("site_id", "endpoint", F.to_date("fetched_at").alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("status") == 200, F.lit(1))).alias("successes"),
                 last.alias("last_status"))
            .withColumn("outcome", F.when(F.col("successes") > 0, F.lit("ok"))
                        .otherwise(F.lit("failed"))))


def fetch_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch attempts per site, endpoint and day: retries, final status, skips."""
    return build_fetch_status(read_table(spark, folder, "weather_payloads"))


def build_weight_audit(weights: DataFrame, archive: DataFrame) -> DataFrame:
    """Per year in the weights or the data: weight sums, region counts, coverage."""
    per_year = (weights.groupBy("year")
                .agg(F.coalesce(F.sum("sun_weight"), F.lit(0.0)).alias("sun_sum"),
                     F.coalesce(F.sum("wind_weight"), F.lit(0.0)).alias("wind_sum"),
                     F.countDistinct(F.when(F.col("sun_weight").isNotNull(), F.col("region")))
                     .alias("n_sun_regions"),
                     F.countDistinct(F.when(F.col("wind_weight").isNotNull(), F.col("region")))
                     .alias("n_wind_regions"))
                .withColumn("covered", F.lit(True)))
    data_years = archive.select(F.year("ts").alias("year")).distinct()
    return (data_years.join(per_year, "year", "full")
            .select("year",
                    F.coalesce("sun_sum", F.lit(0.0)).alias("sun_sum"),
                    F.coalesce("wind_sum", F.lit(0.0)).alias("wind_sum"),
                    F.coalesce("n_sun_regions", F.lit(0)).cast("long").alias("n_sun_regions"),
                    F.coalesce("n_wind_regions", F.lit(0)).cast("long").alias("n_wind_regions"),
                    F.coalesce("covered", F.lit(False)).alias("covered")))


def weight_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit yearly regional weights and list data years that have none."""
    return build_weight_audit(read_table(spark, folder, "region_weights"),
                              read_table(spark, folder, "weather_archive"))


def build_site_daily_completeness(snapshot: DataFrame) -> DataFrame:
    """Per site and UTC day of the current archive: stored hours, hours with all
    four measures present, and the share of the day's 24 hours that are complete."""
    complete = (F.col("temperature").isNotNull() & F.col("wind_speed").isNotNull()
                & F.col("sunshine_s").isNotNull() & F.col("gti").isNotNull())
    return (snapshot.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("stored_hours"),
                 F.count(F.when(complete, F.lit(1))).alias("complete_hours"))
            .withColumn("completeness", F.col("complete_hours") / F.lit(24.0)))


def site_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingest check: how complete each site's stored day is."""
    from gridcast.plans.weather import archive_snapshot
    return build_site_daily_completeness(archive_snapshot(spark, folder))
