"""Issued forecasts against a folder cut to what was known that day, and the share of prices inside their range."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_price_forecast import SCHEMA, at, planted

from gridcast.plans.issued import build_price_range, issue_days, issued_forecasts
from gridcast.plans.price_forecast import build_backtest, build_next_week, model_hours, next_week_models, next_week_prices
from gridcast.sources.tables import read_table, table_path

FETCHED = {"weather_archive": "api_call_ts", "weather_payloads": "fetched_at", "market_payloads": "fetched_at"}
JUDGED = "zone string, ts timestamp, issue_day date, observed boolean, prediction double, hindsight double"


def test_each_day_knows_only_what_was_fetched(spark, small, tmp_path):
    days = issue_days(spark, small)
    store = str(tmp_path / "store")
    issued = issued_forecasts(spark, small, store).collect()
    assert issued and all(r["hindsight"] is not None for r in issued)
    for day in days:
        known = str(tmp_path / str(day))
        for name in ("weather_sites", "region_weights", "market_areas", *FETCHED):
            table = read_table(spark, small, name)
            if name in FETCHED:
                table = table.where(F.to_date(FETCHED[name]) <= F.lit(day))
            table.write.parquet(table_path(known, name))
        want = {(r["zone"], r["ts"]): (r["origin"], r["prediction"]) for r in next_week_prices(spark, known).collect()}
        got = {(r["zone"], r["ts"]): (r["origin"], r["prediction"]) for r in issued if r["issue_day"] == day}
        assert got.keys() == want.keys()
        for key, (origin, prediction) in want.items():
            assert got[key][0] == origin and got[key][1] == pytest.approx(prediction, abs=2e-4)
    assert sorted(issued_forecasts(spark, small, store).collect()) == sorted(issued)


def ranges(spark, judged: list[tuple]) -> dict:
    hours = model_hours(spark.createDataFrame(planted(100, 93 * 24), SCHEMA))
    got = build_price_range(build_next_week(hours, next_week_models(hours)), hours, build_backtest(hours),
                            spark.createDataFrame(judged, JUDGED), at(93 * 24).date() - dt.timedelta(days=1)).collect()
    assert len(got) == 168 and all(r["low"] <= r["middle"] <= r["high"] for r in got)
    return {r["ts"]: (r["low"], r["high"]) for r in got}


def test_four_in_five_prices_lie_in_the_range(spark):
    actual = {row[1]: row[5] for row in planted(100, 100 * 24)}
    inside = [low <= actual[ts] <= high for ts, (low, high) in ranges(spark, []).items()]
    assert 0.7 <= sum(inside) / len(inside) <= 0.9


def test_wrong_weather_forecasts_widen_the_range_of_their_lead_and_later(spark):
    day = dt.date(2025, 5, 1)
    judged = [("A", dt.datetime(2025, 5, 4, h), day, True, 50.0, 50.0 + 10 * (-1) ** h) for h in range(24)]
    judged.append(("A", dt.datetime(2025, 5, 2), day, False, 50.0, 500.0))
    narrow, wide = ranges(spark, []), ranges(spark, judged)
    for ts, (low, high) in wide.items():
        if ts < at(95 * 24):
            assert (low, high) == narrow[ts]
        else:
            assert high - low == pytest.approx(2 * 12.816, rel=0.01)


def test_young_zone_takes_the_spread_of_its_prices(spark):
    hours = model_hours(spark.createDataFrame(planted(9, 48), SCHEMA))
    got = build_price_range(build_next_week(hours, next_week_models(hours)), hours, build_backtest(hours),
                            spark.createDataFrame([], JUDGED), at(48).date()).collect()
    assert len(got) == 168 and all(r["low"] < r["middle"] < r["high"] for r in got)
