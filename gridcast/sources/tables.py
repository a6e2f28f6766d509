"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers declare the schema, prune to what the caller selects (Catalyst pushes
column pruning and filters down to the Parquet scan), and turn NaN measures
into NULL on entry so that every later mean, max and comparison skips them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import use_utc
from gridcast.sources import schemas


#: Bytes of the stored archive per partition. Its rows take some twenty times as much in memory.
STORED_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_archive_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The stored site archive, with all rows of a site and hour in one partition.

    The number of partitions grows with the table, so what a task ranks or groups doesn't.
    """
    archive = read_table(spark, folder, "weather_archive")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, "weather_archive"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    partitions = -(-fs.getContentSummary(path).getLength() // STORED_BYTES)
    return archive.repartition(partitions, "site_id", "ts") if partitions > 1 else archive


def nan_to_null(column: str | Column) -> Column:
    """NULL where the value is NaN or NULL, else the value."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~F.isnan(c), c)


def with_nan_as_null(df: DataFrame, columns=schemas.WEATHER_MEASURES) -> DataFrame:
    """Replace NaN by NULL in ``columns`` (missing readings)."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Scan a site archive; a missing path gives an empty table of the archive schema.

    Measures come back with NaN turned into NULL.
    """
    use_utc(spark)
    if not _exists(spark, path):
        return with_nan_as_null(spark.createDataFrame([], schemas.WEATHER_ARCHIVE))
    return with_nan_as_null(spark.read.schema(schemas.WEATHER_ARCHIVE).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, decided after ``df``'s own columns.

    A plain ``where`` on a column derived from a parsed payload is pushed below
    the projection that parses it, and the optimizer then copies the parse
    into every reference of the predicate. Keeping rows through a generator
    (one output row when true, none otherwise) holds the predicate above the
    parse, so each body is parsed once.
    """
    flag = "_keep_row"
    return (df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(flag))
              .drop(flag))
