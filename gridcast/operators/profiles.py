"""Seasonal envelopes that bound what-if scenarios.

The solar envelope is the largest weighted irradiance per calendar slot
(month or ISO week, and hour of day) pooled over years; the wind band is a
pair of per-hour quantiles. Both group by a handful of calendar slots, so
partial aggregation reduces any input size to a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEAK_FLOOR = 0.1
WIND_QUANTILES = (0.0001, 0.999)


def peak_profile(df: DataFrame, period: str = "month", value: str = "gti_weighted") -> DataFrame:
    """Per (period, hour): largest ``value`` above 0.1, else 0; and the display
    position ``(period - 1) * 24 + hour``."""
    if period == "month":
        slot = F.month("ts")
    elif period == "week":
        slot = F.weekofyear("ts")
    else:
        raise ValueError(f"period must be 'month' or 'week', got {period!r}")
    peak = F.coalesce(F.max(F.when(F.col(value) > PEAK_FLOOR, F.col(value))), F.lit(0.0))
    return (df.groupBy(slot.alias(period), F.hour("ts").alias("hour"))
            .agg(peak.alias("gti_peak"))
            .withColumn("profile_pos", ((F.col(period) - 1) * 24 + F.col("hour")).cast("int")))


def wind_band(df: DataFrame, value: str = "wind_weighted", exact: bool = True,
              accuracy: int = 100_000) -> DataFrame:
    """Per UTC hour of day: the 0.0001 and 0.999 quantiles of non-null ``value``.

    Exact quantiles interpolate linearly between order statistics (position
    q * (n - 1)) and hold each hour's values in memory; ``exact=False`` uses a
    bounded-memory sketch whose rank error is at most ``n / accuracy``.
    """
    qs = F.array(*[F.lit(q) for q in WIND_QUANTILES])
    if exact:
        quant = F.percentile(F.col(value), qs)
    else:
        quant = F.percentile_approx(F.col(value), qs, accuracy)
    out = (df.where(F.col(value).isNotNull())
           .groupBy(F.hour("ts").alias("hour"))
           .agg(quant.alias("_q"), F.count(value).alias("n_values")))
    lo, hi = F.col("_q")[0], F.col("_q")[1]
    return out.select("hour", F.least(lo, hi).alias("wind_min"),
                      F.greatest(lo, hi).alias("wind_max"), "n_values")


def wind_scenario(wind_min, wind_max, factor):
    """``min + factor * (max - min)``; exactly 0 when the factor is 0."""
    return F.when(factor == 0, F.lit(0.0)).otherwise(wind_min + factor * (wind_max - wind_min))


def describe(df, columns, keys=()):
    """Per series: count, mean, sample std, min, exact quartiles and max of each
    column (non-null values; quartiles interpolate between order statistics)."""
    aggs = []
    for c in columns:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_samp(c).alias(f"{c}_std"), F.min(c).alias(f"{c}_min"),
                 q[0].alias(f"{c}_q25"), q[1].alias(f"{c}_q50"), q[2].alias(f"{c}_q75"),
                 F.max(c).alias(f"{c}_max")]
    return df.groupBy(*keys).agg(*aggs)
