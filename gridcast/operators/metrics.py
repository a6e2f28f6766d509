"""Forecast error metrics over long-form (keys, actual, prediction) rows.

All metrics are plain aggregates, so partial aggregation combines them
map-side and a scorecard for any number of series and models is one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _error() -> Column:
    return F.col("actual") - F.col("prediction")


def r_squared(sse: Column, sst: Column) -> Column:
    """1 - SSE/SST; 1 when both are 0 and 0 when only SST is 0."""
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - sse / sst))


def error_metrics(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: number of complete pairs, MSE, MAE and R squared (NULL without pairs)."""
    paired = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    e = F.when(paired, _error())
    a = F.when(paired, F.col("actual"))
    agg = pairs.groupBy(*keys).agg(
        F.count(e).alias("n_pairs"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), (F.var_pop(a) * F.count(a)).alias("_sst"))
    return agg.select(*keys, "n_pairs", "mse", "mae",
                      F.when(F.col("n_pairs") > 0, r_squared(F.col("_sse"), F.col("_sst")))
                      .alias("r2"))


def scorecard(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: RMSE, MAE, sample std of residuals, R squared, market std (all
    non-null actuals) and RMSE relative to the std of the paired actuals."""
    paired = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    e = F.when(paired, _error())
    a = F.when(paired, F.col("actual"))
    agg = pairs.groupBy(*keys).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.stddev_samp(e).alias("residual_std"),
        F.sum(e * e).alias("_sse"), (F.var_pop(a) * F.count(a)).alias("_sst"),
        F.count(e).alias("_n"),
        F.stddev_samp("actual").alias("market_std"),
        F.stddev_samp(a).alias("_sd_paired"))
    return agg.select(
        *keys, "rmse", "mae", "residual_std",
        F.when(F.col("_n") > 0, r_squared(F.col("_sse"), F.col("_sst"))).alias("r2"),
        "market_std",
        F.when(F.col("_sd_paired") > 0, F.col("rmse") / F.col("_sd_paired")).alias("relative_rmse"))


def loss_summary(pairs: DataFrame, keys: Sequence[str], huber_delta: float = 1.0) -> DataFrame:
    """Per key with at least one complete pair: mean squared, absolute and Huber loss."""
    complete = pairs.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    e = _error()
    huber = F.when(F.abs(e) < huber_delta, 0.5 * e * e).otherwise(
        huber_delta * (F.abs(e) - 0.5 * huber_delta))
    return complete.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse_loss"),
        F.avg(F.abs(e)).alias("mae_loss"), F.avg(huber).alias("huber_loss"))
