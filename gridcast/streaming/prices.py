"""Keep hourly zone prices current from arriving market payload files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from gridcast.operators.resample import hourly_mean, latest_values
from gridcast.sources.market_payloads import (classify_market_payloads, market_rejects, price_points,
                                              resolve_areas)
from gridcast.sources.schemas import MARKET_PAYLOADS
from gridcast.streaming.logs import append_batch, arriving_files, read_log, run_stream

POINTS = StructType([StructField("zone", StringType()), StructField("instant", TimestampType()),
                     StructField("price", DoubleType()), StructField("fetched_at", TimestampType()),
                     StructField("fetch_id", LongType())])


def batch_points(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Decoded non-null zone price points of a set of payloads."""
    classified = resolve_areas(classify_market_payloads(payloads.where(F.col("endpoint") == "price")),
                               areas, "bidding_zone")
    return (price_points(classified).withColumnRenamed("area_code", "zone")
            .where(F.col("price").isNotNull())
            .select(*POINTS.fieldNames()))


def stream_prices(spark: SparkSession, landing: str, areas: DataFrame, points_path: str,
                  rejects_path: str, checkpoint: str, max_files: int | None = 1,
                  available_now: bool = True):
    """Stream market payload files from ``landing`` into a price-point log.

    ``max_files`` files make a batch, or with None all that have arrived.
    """
    areas = areas.select("area_code", "kind")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch_points(batch, areas), points_path, batch_id)
        append_batch(market_rejects(classify_market_payloads(batch)), rejects_path, batch_id)

    return run_stream(arriving_files(spark, MARKET_PAYLOADS, landing, max_files), handle, checkpoint, available_now)


def current_prices(spark: SparkSession, points_path: str) -> DataFrame:
    """Hourly zone prices from the logged points: newest fetch per instant,
    then the hourly mean on a gap-free spine (as the batch job)."""
    kept = latest_values(read_log(spark, points_path, POINTS), ["zone"], "price")
    return hourly_mean(kept, ["zone"], "price", "price").select("zone", "ts", "price", "n_values")
