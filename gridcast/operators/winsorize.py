"""Winsorizing by order statistics (not interpolated quantiles).

With ``n`` non-null values and ``k = floor(n * limit)``, the lower bound is the
(k+1)-th smallest value and the upper bound the (k+1)-th largest, repeated
values counted each time. The bounds come from a per-key value histogram and a
running count, so only distinct values per key are ordered, and are joined
back to clamp each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.scalars import attach_one_row


def winsor_bounds(df: DataFrame, keys: Sequence[str], value: str,
                  lower_limit: float = 0.002, upper_limit: float = 0.002) -> DataFrame:
    """Per key: ``lower`` and ``upper`` order-statistic bounds of non-null ``value``."""
    part = list(keys) or [F.lit(0)]
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*part).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)
    hist = (hist.withColumn("_cum", F.sum("_c").over(running))
                .withColumn("_n", F.sum("_c").over(whole)))
    k_lo = F.floor(F.col("_n") * F.lit(lower_limit))
    k_hi = F.floor(F.col("_n") * F.lit(upper_limit))
    return (hist.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= k_lo + 1, F.col(value))).alias("lower"),
                 F.min(F.when(F.col("_cum") >= F.col("_n") - k_hi, F.col(value))).alias("upper")))


def winsorize(df: DataFrame, keys: Sequence[str], value: str, out: str,
              lower_limit: float = 0.002, upper_limit: float = 0.002,
              keep_bounds: bool = False) -> DataFrame:
    """Add ``out`` = ``value`` clamped to its key's bounds; NULL stays NULL."""
    bounds = winsor_bounds(df, keys, value, lower_limit, upper_limit)
    joined = df.join(bounds, list(keys), "left") if keys else attach_one_row(df, bounds)
    clamped = F.when(F.col(value).isNotNull(),
                     F.least(F.greatest(F.col(value), F.col("lower")), F.col("upper")))
    joined = joined.withColumn(out, clamped)
    return joined if keep_bounds else joined.drop("lower", "upper")
