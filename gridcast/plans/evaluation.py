"""Evaluation of price forecasts against the market.

The jobs score two seasonal-naive stand-in forecasts (the price 24 and 168
hours earlier) so the scoring path runs and can be checked end to end on
market data alone; trained forecasts use the same operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import metrics
from gridcast.plans import market
from gridcast.plans.features import default_origin, first_rows_of_local_day
from gridcast.plans.nightly import merged_archive
from gridcast.plans.weather import decode_forecast_payloads
from gridcast.session import materialize
from gridcast.sources.schemas import WEATHER_MEASURES
from gridcast.sources.tables import read_table

# Stand-in models: name and how many hours earlier the copied price lies.
NAIVE_MODELS = (("naive_24", 24), ("naive_168", 168))
EVALUATION_HOURS = 168


def with_naive_forecasts(prices: DataFrame) -> DataFrame:
    """Add one column per stand-in: the zone's price that many hours earlier.

    The hourly prices are read once per model and once as actuals, so they
    are materialized first.
    """
    prices = materialize(prices)
    out = prices
    for name, lag_hours in NAIVE_MODELS:
        earlier = prices.select("zone", (F.col("ts") + F.expr(f"INTERVAL {lag_hours} HOURS"))
                                .alias("ts"), F.col("price").alias(name))
        out = out.join(earlier, ["zone", "ts"], "left")
    return out


def long_pairs(wide: DataFrame) -> DataFrame:
    """(zone, ts, model, actual, prediction) rows from a table with one column per model."""
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction"))
                       for name, _ in NAIVE_MODELS])
    return wide.select("zone", "ts", F.col("price").alias("actual"),
                       F.inline(models))


def evaluation_rows(spark: SparkSession, folder: str, day: dt.date | None) -> DataFrame:
    """Per zone, the first week of hourly prices from local day ``day``, with stand-ins."""
    day = day or default_origin(spark, folder).date()
    prices = with_naive_forecasts(market.hourly_prices(spark, folder)
                                  .select("zone", "ts", "price"))
    return first_rows_of_local_day(prices, day, EVALUATION_HOURS, keys=["zone"])


def error_metrics(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """MSE, MAE and R squared of the stand-ins per zone over the evaluation week."""
    return metrics.error_metrics(long_pairs(evaluation_rows(spark, folder, day)),
                                 ["zone", "model"])


def model_scorecard(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """RMSE, MAE, residual spread, R squared and relative RMSE per zone and model."""
    return metrics.scorecard(long_pairs(evaluation_rows(spark, folder, day)), ["zone", "model"])


def loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared, absolute and Huber loss of the stand-ins over all hours per zone."""
    prices = with_naive_forecasts(market.hourly_prices(spark, folder)
                                  .select("zone", "ts", "price"))
    return metrics.loss_summary(long_pairs(prices), ["zone", "model"])


def comparison_table(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Market price and stand-in forecasts side by side over each zone's evaluation week."""
    rows = evaluation_rows(spark, folder, day)
    return rows.select("zone", "ts", F.col("price").alias("market"),
                       *[name for name, _ in NAIVE_MODELS])


def build_forecast_accuracy(forecasts: DataFrame, observed: DataFrame, sites: DataFrame) -> DataFrame:
    """Bias and error of site forecasts per region, measure and days between fetch and hour.

    ``forecasts`` may hold several fetches of an hour, and all of them count;
    ``observed`` holds one row per site and hour.
    """
    seen = observed.select("site_id", "ts", F.struct(*WEATHER_MEASURES).alias("seen"))
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(m) - F.col(f"seen.{m}")).alias("error"))
                               for m in WEATHER_MEASURES]))
    error = F.col("error")
    return (forecasts.where(F.col("ts").isNotNull()).join(seen, ["site_id", "ts"])
            .join(sites.select("site_id", "region"), "site_id")
            .select("region", F.date_diff(F.to_date("ts"), F.to_date("fetched_at")).alias("lead_day"), pairs)
            .where(error.isNotNull())
            .groupBy("region", "measure", "lead_day")
            .agg(F.count("*").alias("n_pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))


def weather_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weather forecasts against the weather later observed."""
    return build_forecast_accuracy(decode_forecast_payloads(spark, folder), merged_archive(spark, folder),
                                   read_table(spark, folder, "weather_sites"))
