"""Attach the values of a one-row aggregate (bounds, origins, counts) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a global aggregate, exactly one row) to
    every row of ``df``. The one row is broadcast; the result has the size of
    ``df``."""
    return df.join(F.broadcast(one_row), how="inner")
