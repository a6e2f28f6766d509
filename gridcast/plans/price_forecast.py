"""Price forecasts of every bidding zone: the coming week, past weeks as a backtest, and what-if weather.

All three share one regression of price on weather, weekend, hour of day and
the price a week earlier, fitted for every zone and origin in one distributed
pass (``operators.regression``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timefmt import is_weekend
from gridcast.operators.regression import fit_before, hour_features, predicted_price
from gridcast.plans.audits import default_as_of
from gridcast.plans.features import scenario_weather
from gridcast.plans.market import hourly_prices
from gridcast.plans.nightly import current_weather, current_zone_hours, merged_archive, zone_hours
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import read_table

HORIZON_HOURS = 168

#: Earlier hours with price and weather that a backtested origin needs.
MIN_LEARNED_HOURS = 192


def model_hours(table: DataFrame) -> DataFrame:
    """Zone hours with the price a week earlier and, where there is weather, the regressors."""
    week = HORIZON_HOURS * 3600
    same_hour = Window.partitionBy("zone").orderBy(F.unix_seconds("ts")).rangeBetween(-week, -week)
    features = hour_features(F.col("ts"), F.col("gti_weighted"), F.col("wind_weighted"), F.col("week_ago"))
    return (table.withColumn("week_ago", F.max("price").over(same_hour))
                 .withColumn("features", F.when(F.col("source").isNotNull(), features)))


def save_run(table: DataFrame, path: str, run: str) -> DataFrame:
    """Add ``table`` to the runs kept at ``path`` and return the written copy."""
    table.write.parquet(f"{path}/run={run}")
    return table.sparkSession.read.schema(table.schema).parquet(f"{path}/run={run}")


# --- the coming week ---------------------------------------------------------------------------

def week_ahead(hours: DataFrame, models: DataFrame) -> DataFrame:
    """The weather hours of the week from each model's origin on, with the model's columns and ``prediction``."""
    end = F.col("origin") + F.make_dt_interval(hours=F.lit(HORIZON_HOURS))
    return (hours.where(F.col("features").isNotNull()).join(models, "zone")
                 .where((F.col("ts") >= F.col("origin")) & (F.col("ts") < end))
                 .withColumn("prediction", predicted_price(F.col("features"))))


def build_next_week(hours: DataFrame, models: DataFrame) -> DataFrame:
    """Each zone's forecast for the weather hours of the week from its origin on."""
    return week_ahead(hours, models).select("zone", "ts", "origin", "gti_weighted", "wind_weighted",
                                            is_weekend(F.col("ts")).cast("int").alias("is_weekend"), "prediction")


def next_week_models(hours: DataFrame) -> DataFrame:
    """One model per zone, whose origin is the hour after the zone's last known price."""
    after = F.max("ts") + F.make_dt_interval(hours=F.lit(1))
    origins = hours.where(F.col("price").isNotNull()).groupBy("zone").agg(after.alias("origin"))
    return fit_before(hours, origins, ["zone"])


def next_week_prices(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Hourly prices of the coming week in every zone, from the weather forecast.

    Every run's ``models`` and ``forecasts`` are added to ``store``, by default
    a new folder under the checkpoint folder.
    """
    store, run = store or scratch_path(spark, "next-week"), uuid.uuid4().hex
    hours = materialize(model_hours(current_zone_hours(spark, folder)))
    models = save_run(next_week_models(hours), f"{store}/models", run)
    return save_run(build_next_week(hours, models), f"{store}/forecasts", run)


# --- past weeks --------------------------------------------------------------------------------

def build_backtest(hours: DataFrame) -> DataFrame:
    """Forecasts of the week after every past UTC midnight, each learned from earlier hours alone.

    Columns: zone, origin, ts, lead_day, price, prediction, week_ago.
    """
    day = F.expr("INTERVAL 1 DAY")
    known = hours.where(F.col("price").isNotNull()).groupBy("zone").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    midnights = F.explode(F.sequence(F.date_trunc("day", "lo"), F.date_trunc("day", "hi"), day))
    models = (fit_before(hours, known.select("zone", midnights.alias("origin")), ["zone"], "day")
              .where(F.col("n_hours") >= MIN_LEARNED_HOURS))
    # An hour belongs to the week of its own day's origin and of the six before it.
    today = F.date_trunc("day", "ts")
    origins = F.explode(F.sequence(today - F.expr("INTERVAL 6 DAYS"), today, day))
    return (hours.where(F.col("features").isNotNull())
                 .select("zone", "ts", "price", "week_ago", "features", origins.alias("origin"))
                 .join(models, ["zone", "origin"])
                 .select("zone", "origin", "ts", (F.date_diff("ts", "origin") + 1).alias("lead_day"), "price",
                         predicted_price(F.col("features")).alias("prediction"), "week_ago"))


def build_skill_by_lead(forecasts: DataFrame) -> DataFrame:
    """Error per zone and lead day, beside that of repeating the price of a week earlier."""
    error, naive = F.col("price") - F.col("prediction"), F.col("price") - F.col("week_ago")
    return (forecasts.where(F.col("price").isNotNull() & F.col("week_ago").isNotNull())
                     .groupBy("zone", "lead_day")
                     .agg(F.countDistinct("origin").alias("n_origins"), F.count("*").alias("n_pairs"),
                          F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                          F.sqrt(F.avg(naive * naive)).alias("naive_rmse"), F.avg(F.abs(naive)).alias("naive_mae")))


def forecast_skill_by_lead(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Backtest of the price forecast from every past day in every zone, by days ahead.

    The forecasts of all origins are added to ``store``, by default a new
    folder under the checkpoint folder.
    """
    hours = materialize(model_hours(current_zone_hours(spark, folder)))
    store = store or scratch_path(spark, "backtest")
    return build_skill_by_lead(save_run(build_backtest(hours), f"{store}/forecasts", uuid.uuid4().hex))


# --- what-if weather ---------------------------------------------------------------------------

def build_scenario_forecast(hours: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every zone's prices under each scenario's weather, beside those under the real weather.

    ``scenarios`` has scenario_id, ts, start, gti_weighted_sc and
    wind_weighted_sc. The first 168 weather hours from each start are forecast.
    """
    ordered = Window.partitionBy("scenario_id").orderBy("ts")
    week = (scenarios.where(F.col("ts") >= F.col("start")).withColumn("place", F.row_number().over(ordered))
                     .where(F.col("place") <= HORIZON_HOURS).drop("place"))
    starts = hours.select("zone", "ts").join(week.select("ts", F.col("start").alias("origin")).distinct(), "ts")
    models = fit_before(hours, starts.select("zone", "origin").distinct(), ["zone"])
    # A weather gap can put an hour's week-earlier price after the start, where it must not be used.
    known = F.when(F.col("ts") < F.col("start") + F.make_dt_interval(hours=F.lit(HORIZON_HOURS)), F.col("week_ago"))

    def price(gti: str, wind: str):
        return predicted_price(hour_features(F.col("ts"), F.col(gti), F.col(wind), known))

    return (hours.where(F.col("features").isNotNull()).join(week, "ts")
                 .join(models.withColumnRenamed("origin", "start"), ["zone", "start"], "left")
                 .select("zone", "scenario_id", "ts", "gti_weighted_sc", "wind_weighted_sc", "price",
                         price("gti_weighted", "wind_weighted").alias("baseline"),
                         price("gti_weighted_sc", "wind_weighted_sc").alias("prediction")))


def scenario_errors(forecasts: DataFrame) -> DataFrame:
    """RMSE and MAE of baseline and prediction against the price, per zone and scenario."""
    errors = {name: F.col("price") - F.col(name) for name in ("baseline", "prediction")}
    return forecasts.groupBy("zone", "scenario_id").agg(
        *[F.sqrt(F.avg(e * e)).alias(f"{name}_rmse") for name, e in errors.items()],
        *[F.avg(F.abs(e)).alias(f"{name}_mae") for name, e in errors.items()])


def scenario_grid_forecast(spark: SparkSession, folder: str, as_of=None, profile: str = "monthly",
                           store: str | None = None) -> DataFrame:
    """Prices of every zone under every sun and wind scenario, beside those under the real weather.

    ``profile`` is the solar envelope that scenarios scale, 'monthly' or
    'weekly'. The run's ``forecasts`` and their ``errors`` against known prices
    are added to ``store``, by default a new folder under the checkpoint folder.
    """
    periods = {"monthly": "month", "weekly": "week"}
    if profile not in periods:
        raise ValueError(f"profile must be 'monthly' or 'weekly', not {profile!r}")
    store, run = store or scratch_path(spark, "scenarios"), uuid.uuid4().hex
    series = materialize(current_weather(spark, folder, merged_archive(spark, folder)))
    hours = materialize(model_hours(zone_hours(series, materialize(hourly_prices(spark, folder)))))
    scenarios = scenario_weather(series, read_table(spark, folder, "scenarios"),
                                 as_of or default_as_of(spark, folder), periods[profile])
    forecasts = save_run(build_scenario_forecast(hours, scenarios), f"{store}/forecasts", run)
    save_run(scenario_errors(forecasts), f"{store}/errors", run)
    return forecasts
