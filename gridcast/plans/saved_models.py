"""Price models that are fitted once, saved, and used until the next one; and what drives prices."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timefmt import is_weekend
from gridcast.operators.asof import latest_before
from gridcast.operators.metrics import error_metrics
from gridcast.operators.regression import FEATURES, RIDGE, fit_before, hour_features, predicted_price
from gridcast.operators.robust import LOSSES, fit_linear
from gridcast.plans.nightly import current_zone_hours
from gridcast.plans.price_forecast import MIN_LEARNED_HOURS
from gridcast.session import materialize, scratch_path, ship_package
from gridcast.sources.tables import _exists

MODELS = """zone string, fitted_at timestamp, n_hours long, mean_price double, low double, high double, weights array<double>,
            loss string, settings map<string,string>"""


def weather_hours(table: DataFrame) -> DataFrame:
    """Zone hours with regressors from weather and calendar alone, as a saved model outlives any known price."""
    features = hour_features(F.col("ts"), F.col("gti_weighted"), F.col("wind_weighted"), F.lit(None).cast("double"))
    return table.withColumn("features", F.when(F.col("source").isNotNull(), features))


def month_starts(hours: DataFrame) -> DataFrame:
    """(zone, origin): the UTC month starts after a zone's first price, up to its last."""
    span = hours.where(F.col("price").isNotNull()).groupBy("zone").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    month = F.expr("INTERVAL 1 MONTH")
    starts = F.sequence(F.date_trunc("month", "lo"), F.date_trunc("month", "hi"), month)
    return span.select("zone", "lo", F.explode(starts).alias("origin")).where("origin > lo").select("zone", "origin")


def fit_models(hours: DataFrame, origins: DataFrame, loss: str = "mse") -> DataFrame:
    """A model row per (zone, origin) with enough earlier hours that have both price and weather.

    Squared loss takes running sums over all origins at once. For 'mae' and
    'huber', each origin's earlier hours are refitted in a task of their own.
    """
    models = fit_before(hours, origins, ["zone"]).where(F.col("n_hours") >= MIN_LEARNED_HOURS)
    if loss != "mse":
        ship_package(hours.sparkSession)

        def refit(rows: pd.DataFrame) -> pd.DataFrame:
            weights, _ = fit_linear(pd.DataFrame(rows["features"].tolist()).to_numpy(float), rows["price"].to_numpy(float), loss)
            return pd.DataFrame({"zone": rows["zone"][:1], "origin": rows["origin"][:1], "weights": [weights]})

        earlier = (hours.where("features is not null and price is not null").select("zone", "ts", "features", "price")
                        .join(models.select("zone", "origin"), "zone").where("ts < origin").drop("ts"))
        robust = earlier.groupBy("zone", "origin").applyInPandas(refit, "zone string, origin timestamp, weights array<double>")
        models = models.drop("weights").join(robust, ["zone", "origin"])
    settings = F.create_map(*[F.lit(v) for v in ("features", ",".join(FEATURES), "ridge", str(RIDGE))])
    return models.withColumnRenamed("origin", "fitted_at").withColumn("loss", F.lit(loss)).withColumn("settings", settings)


def saved_models(spark: SparkSession, path: str) -> DataFrame:
    """All models saved at ``path``."""
    return spark.read.schema(MODELS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], MODELS)


def score_saved(hours: DataFrame, models: DataFrame) -> DataFrame:
    """Each weather hour's price by the latest model fitted at or before it. Nothing is fitted here."""
    known = latest_before(hours.where(F.col("features").isNotNull()), models, ["zone"], "fitted_at")
    return known.select("zone", "ts", "fitted_at", "gti_weighted", "wind_weighted", "price",
                        predicted_price(F.col("features")).alias("prediction"))


def saved_model_forecast(spark: SparkSession, folder: str, store: str | None = None, loss: str = "mse") -> DataFrame:
    """Every hour's price by the latest model saved before it, to see how long a model stays good.

    A zone gets a model at each month start. ``store``, by default a new folder under the checkpoint folder,
    keeps the ``models``, and per run the ``forecasts`` and their ``scores`` per zone
    and model. Models found there are used as they are; only missing ones are fitted.
    ``loss`` is 'mse', 'mae' or 'huber'.
    """
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {LOSSES}, not {loss!r}")
    store, run = store or scratch_path(spark, "saved-models"), uuid.uuid4().hex
    hours = materialize(weather_hours(current_zone_hours(spark, folder)))
    path = f"{store}/models"
    known = saved_models(spark, path).where(F.col("loss") == loss).select("zone", F.col("fitted_at").alias("origin"))
    missing = materialize(month_starts(hours).join(known, ["zone", "origin"], "left_anti"))
    columns = saved_models(spark, path).columns
    fit_models(hours, missing, loss).select(*columns).write.mode("append").parquet(path)
    forecasts = score_saved(hours, saved_models(spark, path).where(F.col("loss") == loss))
    forecasts.write.parquet(f"{store}/forecasts/run={run}")
    written = spark.read.schema(forecasts.schema).parquet(f"{store}/forecasts/run={run}")
    error_metrics(written.withColumnRenamed("price", "actual"), ["zone", "fitted_at"]).write.parquet(f"{store}/scores/run={run}")
    return written


DRIVERS = """zone string, hour int, loss string, n_hours long, base double, sun_effect double, wind_effect double,
             weekend_effect double, mean_loss double"""


def build_price_drivers(table: DataFrame) -> DataFrame:
    """Per zone, hour of day and loss: the price without sun and wind, and what each adds.

    A group holds one row per day, so it grows with the time span alone.
    """
    ship_package(table.sparkSession)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        # In order of time, so that a rerun adds up in the same order.
        rows = rows.sort_values("ts")
        x = rows[["one", "gti_weighted", "wind_weighted", "weekend"]].to_numpy(float)
        found = []
        for loss in LOSSES:
            effects, mean = fit_linear(x, rows["price"].to_numpy(float), loss)
            found.append((rows["zone"].iloc[0], rows["hour"].iloc[0], loss, len(rows), *effects, mean))
        return pd.DataFrame(found)

    complete = table.where("price is not null and source is not null").select(
        "zone", F.hour("ts").alias("hour"), "ts", "price", F.lit(1.0).alias("one"), is_weekend(F.col("ts")).cast("double").alias("weekend"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("gti_weighted", "wind_weighted")])
    return complete.groupBy("zone", "hour").applyInPandas(fit, DRIVERS)


def price_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much sun and wind move each zone's price at each hour of the day, under three losses."""
    return build_price_drivers(current_zone_hours(spark, folder))
