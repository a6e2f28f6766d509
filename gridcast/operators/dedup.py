"""Keep one row per key by an explicit priority (never by frame order)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], priority: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``priority`` (a list of sort columns).

    The whole winning row is kept, including its NULLs. Rows tied on every
    priority column must be identical copies for the result to be
    deterministic, which is what the stored tables promise for their keys.
    The window is partitioned by the full key, so a hot site or zone is spread
    over many tasks by its timestamps.
    """
    w = Window.partitionBy(*keys).orderBy(*priority)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def keep_latest(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``newest_first`` columns."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in newest_first])
