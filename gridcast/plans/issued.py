"""Price forecasts as they would have been issued on each past day, and the coming week's prices as a range.

A past day's forecast may use only what had been fetched by then. Most weather
hours were never fetched again after the first of these days, so they are
averaged once for all days. Each day then works on the few hours that
still changed, and on series with one row per hour.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.regression import hour_features, predicted_price
from gridcast.plans.market import fetched_price_points, hourly_from_points
from gridcast.plans.nightly import zone_hours
from gridcast.plans.price_forecast import build_backtest, build_next_week, model_hours, next_week_models, save_run, week_ahead
from gridcast.plans.weather import (ARCHIVE_COLUMNS, build_archive_snapshot, build_national_forecast, build_national_history,
                                    build_stitched, decoded_forecast_rows)
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import _exists, read_table
from gridcast.streaming.archive_refresh import payload_archive_rows

ISSUED = """issue_day date, zone string, ts timestamp, origin timestamp, gti_weighted double, wind_weighted double,
            week_ago double, prediction double, mean_price double, low double, high double, weights array<double>"""

#: Issue days that are fitted and written together.
DAYS_AT_ONCE = 14

#: Standard deviations between the middle of a normal distribution and the value that one in ten exceeds.
TENTH = 1.2816


def known_by(rows: DataFrame, fetched: str, day: dt.date | None) -> DataFrame:
    """Rows fetched on ``day`` (UTC) or earlier; all rows without a day."""
    return rows if day is None else rows.where(F.to_date(fetched) <= F.lit(day))


@dataclass
class FetchedTables:
    """Everything fetched so far, decoded once, from which the state of any issue day is rebuilt."""
    settled: DataFrame
    moving: DataFrame
    forecasts: DataFrame
    points: DataFrame
    sites: DataFrame
    weights: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, first_day: dt.date) -> FetchedTables:
        """``settled`` holds the national hours that no fetch after ``first_day`` touched, ``moving`` the site rows of the others."""
        sites, weights = read_table(spark, folder, "weather_sites"), read_table(spark, folder, "region_weights")
        fetched = payload_archive_rows(read_table(spark, folder, "weather_payloads"), sites)
        rows = read_table(spark, folder, "weather_archive").select(*ARCHIVE_COLUMNS).unionByName(fetched.select(*ARCHIVE_COLUMNS))
        touched = materialize(rows.where(F.to_date("api_call_ts") > F.lit(first_day)).select("ts").distinct())
        settled = build_archive_snapshot(rows.join(touched, "ts", "left_anti"))
        return cls(materialize(build_national_history(settled, sites, weights, "latest")),
                   materialize(rows.join(touched, "ts", "left_semi")),
                   materialize(decoded_forecast_rows(spark, folder)), materialize(fetched_price_points(spark, folder)),
                   sites, weights)

    def weather(self, day: dt.date | None = None) -> DataFrame:
        """The national hourly series as known on ``day``, or now."""
        moving = build_archive_snapshot(known_by(self.moving, "api_call_ts", day))
        history = self.settled.unionByName(build_national_history(moving, self.sites, self.weights, "latest"))
        forecast = build_national_forecast(known_by(self.forecasts, "fetched_at", day), self.sites, self.weights, "latest")
        return materialize(build_stitched(history, forecast))

    def prices(self) -> DataFrame:
        """Hourly prices of every zone as known now."""
        return materialize(hourly_from_points(self.points))

    def prices_by_day(self, days: list[dt.date]) -> DataFrame:
        """Hourly prices as known on each of ``days``; ``zone`` is a pair of day and zone."""
        day = F.explode(F.array(*[F.lit(d) for d in days]))
        known = self.points.withColumn("issue_day", day).where(F.to_date("fetched_at") <= F.col("issue_day"))
        return materialize(hourly_from_points(known.withColumn("area_code", F.struct("issue_day", "area_code"))))


def issue(tables: FetchedTables, days: list[dt.date]) -> DataFrame:
    """Week-ahead forecasts of every zone from what was known on each of ``days``, with the models behind them.

    A zone as known on one day is a series of its own, so all days are fitted together.
    """
    prices = tables.prices_by_day(days)
    hours = reduce(DataFrame.unionByName, [zone_hours(tables.weather(d), prices.where(F.col("zone.issue_day") == F.lit(d)))
                                           for d in days])
    hours = materialize(model_hours(hours))
    return week_ahead(hours, next_week_models(hours)).withColumns({"issue_day": F.col("zone.issue_day"),
                                                                   "zone": F.col("zone.area_code")})


def with_hindsight(issued: DataFrame, weather: DataFrame, prices: DataFrame) -> DataFrame:
    """Issued forecasts beside the price that came and what the same model says to the weather as now known.

    ``observed`` tells whether that weather was measured or is still a forecast.
    """
    now = weather.select("ts", F.col("gti_weighted").alias("gti_now"), F.col("wind_weighted").alias("wind_now"),
                         (F.col("source") == "history").alias("observed"))
    features = hour_features(F.col("ts"), F.col("gti_now"), F.col("wind_now"), F.col("week_ago"))
    return (issued.join(now, "ts", "left").join(prices.select("zone", "ts", "price"), ["zone", "ts"], "left")
                  .withColumn("hindsight", predicted_price(features)))


def issue_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """The UTC days on which weather was fetched."""
    days = read_table(spark, folder, "weather_payloads").select(F.to_date("fetched_at")).distinct()
    return sorted(r[0] for r in days.collect())


def issue_missing(spark: SparkSession, tables: FetchedTables, days: list[dt.date], path: str) -> DataFrame:
    """All forecasts kept at ``path``, after adding those of ``days`` that are not there yet."""
    done = ({r[0] for r in spark.read.schema(ISSUED).parquet(path).select("issue_day").distinct().collect()}
            if _exists(spark, path) else set())
    columns = spark.createDataFrame([], ISSUED).columns
    missing = [d for d in days if d not in done]
    for start in range(0, len(missing), DAYS_AT_ONCE):
        issue(tables, missing[start:start + DAYS_AT_ONCE]).select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(ISSUED).parquet(path) if _exists(spark, path) else spark.createDataFrame([], ISSUED)


def issued_forecasts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every past day's week-ahead price forecast from only what was known that day, beside the price that came.

    ``hindsight`` is the same model's price for the weather as now known, so
    it tells errors of the weather forecast from those of the price model.
    ``store`` (by default a new folder under the checkpoint folder) keeps the
    forecasts of every issue day; days found there are not issued again.
    """
    days = issue_days(spark, folder)
    tables = FetchedTables.read(spark, folder, days[0] if days else dt.date.max)
    issued = issue_missing(spark, tables, days, f"{store or scratch_path(spark, 'issued')}/forecasts")
    return with_hindsight(issued, tables.weather(), tables.prices()).select(
        "issue_day", "zone", "ts", "origin", "gti_weighted", "wind_weighted", "price", "prediction", "hindsight")


# --- the coming week as a range ----------------------------------------------------------------

def build_price_range(forecasts: DataFrame, hours: DataFrame, past: DataFrame, judged: DataFrame, last_day: dt.date) -> DataFrame:
    """``forecasts`` as prices that the actual one stays below with a chance of 10, 50 and 90 percent.

    ``past`` has backtested forecasts under the real weather, whose errors are
    the price model's. ``judged`` has issued forecasts with hindsight: how far a wrong
    weather forecast moved the price, by days ahead. A longer lead
    counts at least the error of the shorter ones. Both errors are independent and add up as squares.
    A zone too young for a backtest takes the spread of its prices.
    """
    def tenths(value):
        return F.percentile(value, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))

    model_error = past.where("price is not null").groupBy("zone").agg(tenths(F.col("price") - F.col("prediction")).alias("errors"))
    spread = (hours.where("price is not null").groupBy("zone").agg(tenths(F.col("price")).alias("q"))
                   .select("zone", F.transform("q", lambda v: v - F.col("q")[1]).alias("spread")))
    moved = F.col("hindsight") - F.col("prediction")
    weather_error = (judged.where("observed").groupBy("zone", F.date_diff("ts", "issue_day").alias("lead"))
                           .agg(F.avg(moved * moved).alias("square"))
                           .groupBy("zone").agg(F.collect_list(F.struct("lead", "square")).alias("leads")))
    lead = F.date_diff("ts", F.lit(last_day))
    squares = F.transform(F.filter("leads", lambda e: e["lead"] <= lead), lambda e: e["square"])
    weather = F.coalesce(F.array_max(squares), F.lit(0.0)) * TENTH ** 2
    q = F.col("q")

    def reach(side: int):
        return F.sqrt((q[side] - q[1]) * (q[side] - q[1]) + weather)

    middle = F.col("prediction") + q[1]
    return (forecasts.join(model_error, "zone", "left").join(spread, "zone", "left").join(weather_error, "zone", "left")
            .withColumn("q", F.coalesce("errors", "spread"))
            .select("zone", "ts", "origin", F.round(middle - reach(0), 4).alias("low"), F.round(middle, 4).alias("middle"),
                    F.round(middle + reach(2), 4).alias("high")))


def next_week_price_range(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The coming week's price of every zone as a range to plan with.

    It is as wide as the price model and the weather forecasts have been off so
    far. ``store`` (by default a new folder under the checkpoint folder) keeps
    every run's ``ranges`` and the ``forecasts`` of each issue day, as in :func:`issued_forecasts`.
    """
    store, days = store or scratch_path(spark, "price-range"), issue_days(spark, folder)
    tables = FetchedTables.read(spark, folder, days[0] if days else dt.date.max)
    issued = issue_missing(spark, tables, days, f"{store}/forecasts")
    weather, prices = tables.weather(), tables.prices()
    hours = materialize(model_hours(zone_hours(weather, prices)))
    ranges = build_price_range(build_next_week(hours, next_week_models(hours)), hours, build_backtest(hours),
                               with_hindsight(issued, weather, prices), days[-1] if days else dt.date.max)
    return save_run(ranges, f"{store}/ranges", uuid.uuid4().hex)
