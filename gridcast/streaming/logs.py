"""Append-only logs of decoded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def arriving_files(spark: SparkSession, schema: StructType, landing: str, max_files: int | None) -> DataFrame:
    """Stream of the Parquet files in ``landing``: ``max_files`` a batch, or with None all that have arrived."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows to the log at ``path``, tagged with its id.

    A batch replayed after a failure appends identical rows again; readers
    collapse them, so the write needs no delete or overwrite.
    """
    df.withColumn("stream_batch", F.lit(int(batch_id)).cast("long")) \
      .write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a log (without the batch tag); an absent log is empty."""
    from gridcast.sources.tables import _exists
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("stream_batch").select(*schema.fieldNames())


def run_stream(reader: DataFrame, handle, checkpoint: str, available_now: bool = True):
    """Run ``handle(batch_df, batch_id)`` over the stream with checkpointed progress.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running and the caller stops it.
    """
    writer = reader.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
