"""Feature scaling fitted on the rows before a forecast origin.

A fitted scaler is one row per series with an ``offset`` and ``scale`` per
column, so it can be stored with a model, joined back to any number of rows,
and inverted with plain column arithmetic: ``scaled = (x - offset) / scale``,
with a zero-width column mapped to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.scalars import attach_one_row

MODEL_COLUMNS = ("gti_weighted", "wind_weighted", "is_weekend", "price_winsorized")


def fit_scaler(df: DataFrame, columns: Sequence[str], kind: str = "minmax",
               keys: Sequence[str] = (), before=None) -> DataFrame:
    """Per series (``keys``): ``<c>_offset`` and ``<c>_scale`` of each column,
    fitted on non-null values with ``ts < before`` when given.

    ``minmax``: offset min, scale max - min. ``standard``: offset mean, scale
    population standard deviation.
    """
    rows = df if before is None else df.where(F.col("ts") < F.lit(before))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        if kind == "minmax":
            aggs += [F.min(x).alias(f"{c}_offset"), (F.max(x) - F.min(x)).alias(f"{c}_scale")]
        elif kind == "standard":
            aggs += [F.avg(x).alias(f"{c}_offset"), F.stddev_pop(x).alias(f"{c}_scale")]
        else:
            raise ValueError(f"scaler must be 'minmax' or 'standard', got {kind!r}")
    return rows.groupBy(*keys).agg(*aggs)


def scale_column(x: Column, offset: Column, scale: Column) -> Column:
    """``(x - offset) / scale``, or 0 for a zero-width column; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(F.coalesce(scale, F.lit(0.0)) == 0, F.lit(0.0)) \
            .otherwise((x.cast("double") - offset) / scale)


def unscale_column(x: Column, offset: Column, scale: Column) -> Column:
    """Inverse of :func:`scale_column` for a column of non-zero width."""
    return x * scale + offset


def apply_scaler(df: DataFrame, fitted: DataFrame, columns: Sequence[str],
                 keys: Sequence[str] = (), suffix: str = "_s") -> DataFrame:
    """Add ``<c><suffix>`` for each column using the fitted series row.

    The fitted table holds one row per series, a size bounded by the number
    of series, and is broadcast.
    """
    joined = df.join(F.broadcast(fitted), list(keys), "left") if keys else attach_one_row(df, fitted)
    scaled = joined.withColumns({
        f"{c}{suffix}": scale_column(F.col(c), F.col(f"{c}_offset"), F.col(f"{c}_scale"))
        for c in columns})
    return scaled.drop(*[f"{c}_{p}" for c in columns for p in ("offset", "scale")])
