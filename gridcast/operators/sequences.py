"""Row windows over an ordered series: training samples and inference windows.

Windows count rows, not hours, exactly as the forecasters see them. Every
window is partitioned by the series keys, so each series is ordered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("gti_weighted", "wind_weighted", "is_weekend")
TARGET = "price_winsorized"


def feature_struct(features: Sequence[str] = FEATURES):
    """Struct of the features as doubles, NULL features as 0."""
    return F.struct(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


def _order(keys: Sequence[str]):
    return Window.partitionBy(*(list(keys) or [F.lit(0)])).orderBy("ts")


def last_rows_before(df: DataFrame, origin, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Rows with ``ts < origin``, keeping only the ``n`` with the largest ts per series."""
    w = Window.partitionBy(*(list(keys) or [F.lit(0)])).orderBy(F.col("ts").desc())
    return (df.where(F.col("ts") < F.lit(origin))
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= n).drop("_r"))


def sequence_samples(rows: DataFrame, length: int, lead: int, keys: Sequence[str] = (),
                     features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Samples ``x`` = features of rows i..i+L-1 and ``y`` = target of row
    i+L+h-1; samples whose label row is past the end or NULL are dropped."""
    w = _order(keys)
    frame = w.rowsBetween(0, length - 1)
    ahead = length + lead - 1
    return (rows.select(*keys, "ts", target, feature_struct(features).alias("_f"))
            .withColumn("x", F.collect_list("_f").over(frame))
            .withColumn("label_ts", F.lead("ts", ahead).over(w))
            .withColumn("y", F.lead(target, ahead).over(w))
            .where(F.col("label_ts").isNotNull() & F.col("y").isNotNull())
            .select(*keys, "label_ts", F.col("ts").alias("first_ts"), "x", "y"))


def preceding_windows(rows: DataFrame, origin, length: int, horizon: int,
                      keys: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """For each of the first ``horizon`` rows at or after ``origin``: its 0-based
    ``step`` and ``x``, the features of the ``length`` rows just before it."""
    w = _order(keys)
    with_x = (rows.select(*keys, "ts", feature_struct(features).alias("_f"))
              .withColumn("x", F.collect_list("_f").over(w.rowsBetween(-length, -1))))
    later = with_x.where(F.col("ts") >= F.lit(origin))
    steps = later.withColumn("step", (F.row_number().over(_order(keys)) - 1).cast("int"))
    return (steps.where((F.col("step") < horizon) & (F.size("x") == length))
            .select(*keys, "ts", "step", "x"))
