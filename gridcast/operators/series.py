"""General operators on keyed hourly series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def align_series(frames: Sequence[DataFrame], how: str = "outer",
                 key: Callable[[Column], Column] | None = None, ts: str = "ts") -> DataFrame:
    """N-way alignment of series on their time key.

    Each key is first normalised (by default truncated to whole seconds, or by
    the caller's ``key`` function), then the frames are joined on it, keeping
    every time of any frame (``outer``) or only times present in all
    (``inner``). Value columns must have distinct names across frames.
    """
    if how not in ("outer", "inner"):
        raise ValueError("how must be 'outer' or 'inner'")
    normalise = key or (lambda c: F.date_trunc("second", c))
    keyed = [f.withColumn(ts, normalise(F.col(ts))) for f in frames]
    return reduce(lambda a, b: a.join(b, ts, "full" if how == "outer" else "inner"), keyed)


def skip_first_rows(df: DataFrame, n: int, keys: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    """Drop the first ``n`` rows of each series in time order (warm-up rows)."""
    w = Window.partitionBy(*(list(keys) or [F.lit(0)])).orderBy(ts)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") > n).drop("_r")


def combined_feature(df: DataFrame, wind_factor: float = 1.0, sun_factor: float = 1.0,
                     out: str = "combined") -> DataFrame:
    """``wind_factor x wind_weighted + sun_factor x gti_weighted`` as one feature."""
    return df.withColumn(out, F.lit(wind_factor) * F.col("wind_weighted")
                         + F.lit(sun_factor) * F.col("gti_weighted"))


def to_utc(ts: Column, source_zone: str | None = None) -> Column:
    """Zoned timestamps are already instants; a wall-clock time (timestamp
    without zone) is read in ``source_zone`` (UTC when not given)."""
    return F.convert_timezone(F.lit(source_zone or "UTC"), F.lit("UTC"),
                              ts.cast("timestamp_ntz")).cast("timestamp")
