"""Saved price models: what they learn from, that they are reused, and how little outliers move a robust fit."""

from __future__ import annotations

import datetime as dt
import tempfile
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.asof import latest_before
from gridcast.operators.robust import fit_linear, mean_loss
from gridcast.plans.saved_models import (build_price_drivers, fit_models, month_starts, saved_model_forecast, score_saved,
                                         weather_hours)
from helpers import spark_rows
from test_price_forecast import SCHEMA, at, planted


def test_latest_before(spark):
    rows = spark.createDataFrame([(k, at(h), h) for k in "ab" for h in range(6)], "k string, ts timestamp, n int")
    versions = spark.createDataFrame([("a", at(1), "x"), ("a", at(4), "y"), ("b", at(9), "z")], "k string, since timestamp, v string")
    found = {(r["k"], r["n"]): r["v"] for r in latest_before(rows, versions, ["k"], "since").collect()}
    assert found == {("a", 1): "x", ("a", 2): "x", ("a", 3): "x", ("a", 4): "y", ("a", 5): "y"}


@pytest.mark.parametrize("loss", ["mse", "mae", "huber"])
def test_models_answer_to_weather_and_ignore_later_prices(spark, loss):
    changed = (dt.datetime(2025, 5, 1) - at(0)).days * 24

    def forecast(rows):
        hours = weather_hours(spark.createDataFrame(rows, SCHEMA))
        return {r["ts"]: r for r in score_saved(hours, fit_models(hours, month_starts(hours), loss)).collect()}

    rows = planted(80, 1_900)
    got = forecast(rows)
    assert {r["fitted_at"] for r in got.values()} == {dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1)}
    assert min(got) == dt.datetime(2025, 4, 1) and max(got) == at(80 * 24 - 1)
    truth = {ts: 120 - 0.1 * gti - 0.8 * wind - 10 * (ts.weekday() >= 5) for _, ts, _, gti, wind, _ in rows}
    assert np.mean([abs(r["prediction"] - truth[ts]) for ts, r in got.items()]) < 1
    later = forecast(planted(80, 1_900, changed_from=changed))
    assert {ts: r["prediction"] for ts, r in got.items()} == pytest.approx({ts: r["prediction"] for ts, r in later.items()})


def test_saved_models_are_reused(spark, medium):
    store = tempfile.mkdtemp(prefix="models-")
    first = saved_model_forecast(spark, medium, store)
    models = spark_rows(spark.read.parquet(f"{store}/models").drop("settings"))
    assert len(models) > 0 and first.count() == first.select("zone", "ts").distinct().count() > 0
    assert first.where("prediction is null or isnan(prediction) or fitted_at > ts").count() == 0
    assert spark_rows(saved_model_forecast(spark, medium, store)) == spark_rows(first)
    assert spark_rows(spark.read.parquet(f"{store}/models").drop("settings")) == models
    assert spark.read.parquet(f"{store}/scores").where("n_pairs > 0").count() > 0


def test_robust_fits_match_a_direct_search():
    """The least absolute loss is reached by a fit through as many rows as it has coefficients."""
    rng = np.random.default_rng(0)
    for _ in range(15):
        x = np.c_[np.ones(12), rng.uniform(0, 500, 12), rng.uniform(0, 60, 12)]
        y = 100 - 0.1 * x[:, 1] + 10 * rng.standard_t(1.5, 12)
        best = min(np.abs(y - x @ np.linalg.solve(x[list(c)], y[list(c)])).mean() for c in combinations(range(12), 3))
        assert fit_linear(x, y, "mae")[1] <= 1.001 * best
        weights, least = fit_linear(x, y, "huber")
        for step in np.r_[np.eye(3), -np.eye(3)] * [1e-2, 1e-4, 1e-3]:
            assert mean_loss(y - x @ (weights + step), "huber") >= least * (1 - 1e-6)


def test_outliers_hardly_move_a_robust_fit():
    rng = np.random.default_rng(1)
    x = np.c_[np.ones(300), rng.uniform(0, 60, 300)]
    y = 50 - 0.8 * x[:, 1] + rng.normal(size=300) / 10
    y[:15] += 3_000
    moved = {loss: abs(fit_linear(x, y, loss)[0] - [50, -0.8]).max() for loss in ("mse", "mae", "huber")}
    assert moved["mae"] < 0.1 and moved["huber"] < 0.3 < 50 < moved["mse"]


def test_price_drivers(spark):
    """Planted effects are found for every hour; one day, and weather that never varies, give finite numbers."""
    rows = planted(60, 60 * 24) + [("B", at(3), "history", 0.0, 5.0, 40.0), ("B", at(4), None, None, None, 40.0)]
    rows += [("C", at(24 * d), "history", 0.0, 0.0, float(d)) for d in range(5)]
    got = {(r["zone"], r["hour"], r["loss"]): r for r in build_price_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 3 * (24 + 1 + 1)
    for (zone, _, loss), r in got.items():
        assert np.isfinite([r["base"], r["sun_effect"], r["wind_effect"], r["weekend_effect"], r["mean_loss"]]).all()
        if zone == "A":
            assert (r["n_hours"], r["sun_effect"], r["wind_effect"]) == (60, pytest.approx(-0.1, abs=0.01), pytest.approx(-0.8, abs=0.05))
        if zone == "B":
            assert r["n_hours"] == 1 and r["mean_loss"] < 1e-9
    assert got["C", 0, "mae"]["mean_loss"] == pytest.approx(6 / 5, abs=1e-6)
