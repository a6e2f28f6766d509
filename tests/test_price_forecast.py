"""The price regression against least squares, and what its forecasts may and may not learn from."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.regression import fit_before
from gridcast.plans.price_forecast import (build_backtest, build_next_week, build_scenario_forecast,
                                           build_skill_by_lead, model_hours, next_week_models)

START = dt.datetime(2025, 3, 3)
SCHEMA = "zone string, ts timestamp, source string, gti_weighted double, wind_weighted double, price double"


def at(hour: int) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def planted(days: int, priced: int, changed_from: int | None = None, seed: int = 1) -> list[tuple]:
    """Made-up zone hours whose price follows the weather and the weekend, for the first ``priced`` hours."""
    noise, rows = random.Random(seed), []
    for h in range(days * 24):
        gti, wind, weekend = noise.uniform(0, 500), noise.uniform(0, 60), at(h).weekday() >= 5
        price = 120 - 0.1 * gti - 0.8 * wind - 10 * weekend + noise.gauss(0, 0.5)
        if changed_from is not None and h >= changed_from:
            price += 1_000
        rows.append(("A", at(h), "history", gti, wind, price if h < priced else None))
    return rows


def test_weights_are_those_of_least_squares_on_earlier_hours(spark):
    hours = model_hours(spark.createDataFrame(planted(20, 480), SCHEMA))
    origins = spark.createDataFrame([("A", at(300)), ("A", at(455)), ("A", at(-5))], "zone string, origin timestamp")
    fitted = {r["origin"]: r for r in fit_before(hours, origins, ["zone"]).collect()}
    assert set(fitted) == {at(300), at(455)}
    rows = sorted((r["ts"], r["features"], r["price"]) for r in hours.collect())
    for origin, model in fitted.items():
        x = np.array([f for ts, f, _ in rows if ts < origin])
        y = np.array([p for ts, _, p in rows if ts < origin])
        best = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert model["n_hours"] == len(y) and model["mean_price"] == pytest.approx(y.mean())
        assert np.abs(x @ np.array(model["weights"]) - best).max() < 0.01


def test_next_week_answers_to_the_weather(spark):
    rows = planted(40, 33 * 24)
    hours = model_hours(spark.createDataFrame(rows, SCHEMA))
    got = build_next_week(hours, next_week_models(hours)).collect()
    assert sorted(r["ts"] for r in got) == [at(h) for h in range(33 * 24, 40 * 24)]
    truth = {ts: 120 - 0.1 * gti - 0.8 * wind - 10 * (ts.weekday() >= 5) for _, ts, _, gti, wind, _ in rows}
    assert np.mean([abs(r["prediction"] - truth[r["ts"]]) for r in got]) < 1


def test_zone_without_weather_before_its_last_price_gets_the_mean(spark):
    rows = [("A", at(0), None, None, None, 10.0), ("A", at(1), None, None, None, 30.0),
            ("A", at(2), "forecast", 5.0, 5.0, None)]
    hours = model_hours(spark.createDataFrame(rows, SCHEMA))
    assert [r["prediction"] for r in build_next_week(hours, next_week_models(hours)).collect()] == [20.0]


def test_later_prices_never_reach_an_origin(spark):
    changed = 15 * 24

    def forecasts(rows):
        found = build_backtest(model_hours(spark.createDataFrame(rows, SCHEMA))).collect()
        return {(r["origin"], r["ts"]): r["prediction"] for r in found if r["origin"] <= at(changed)}

    before = forecasts(planted(25, 600))
    assert {o for o, _ in before} == {at(24 * d) for d in range(8, 16)}
    assert before == forecasts(planted(25, 600, changed_from=changed))


def test_skill_counts_origins_and_pairs_per_lead_day(spark):
    got = build_skill_by_lead(build_backtest(model_hours(spark.createDataFrame(planted(12, 288), SCHEMA)))).collect()
    assert {r["lead_day"]: (r["n_origins"], r["n_pairs"]) for r in got} == {1: (4, 96), 2: (3, 72), 3: (2, 48), 4: (1, 24)}
    assert all(r["rmse"] < r["naive_rmse"] and r["mae"] <= r["rmse"] for r in got)


def test_scenario_with_the_real_weather_equals_the_baseline(spark):
    table = spark.createDataFrame(planted(30, 720) + [("B", at(710), "history", 1.0, 1.0, 50.0)], SCHEMA)
    hours = model_hours(table)
    real = table.where("zone = 'A'").select(
        "ts", F.lit(at(480)).alias("start"), F.col("gti_weighted").alias("gti_weighted_sc"))
    wind = table.where("zone = 'A'").select("ts", "wind_weighted")
    same = real.join(wind, "ts").withColumnRenamed("wind_weighted", "wind_weighted_sc").withColumn("scenario_id", F.lit("same"))
    calm = same.withColumn("wind_weighted_sc", F.lit(0.0)).withColumn("scenario_id", F.lit("calm"))
    got = build_scenario_forecast(hours, same.unionByName(calm)).where("zone = 'A'").collect()
    assert len(got) == 2 * 168 and min(r["ts"] for r in got) == at(480)
    assert all(r["prediction"] == r["baseline"] for r in got if r["scenario_id"] == "same")
    assert np.mean([r["prediction"] - r["baseline"] for r in got if r["scenario_id"] == "calm"]) > 15


def test_scenario_of_a_zone_without_earlier_prices_is_null(spark):
    hours = model_hours(spark.createDataFrame([("B", at(5), "history", 1.0, 1.0, 50.0)], SCHEMA))
    weather = spark.createDataFrame([("s", at(5), at(0), 1.0, 2.0)], "scenario_id string, ts timestamp, start timestamp, "
                                    "gti_weighted_sc double, wind_weighted_sc double")
    row = build_scenario_forecast(hours, weather).first()
    assert (row["price"], row["baseline"], row["prediction"]) == (50.0, None, None)
