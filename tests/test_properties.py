"""Properties: partitioning does not change results, scaling inverts,
and winsorizing keeps order and NULLs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.operators.scaling import apply_scaler, fit_scaler, unscale_column
from gridcast.operators.winsorize import winsorize
from gridcast.plans import market, weather
from helpers import spark_rows


def test_results_ignore_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(weather.national_weather_history(spark, small))
        prices_one = spark_rows(market.hourly_prices(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert spark_rows(weather.national_weather_history(spark, small)) == one
        assert spark_rows(market.hourly_prices(spark, small)) == prices_one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values)
def test_unscale_undoes_scale(spark, xs):
    base = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=i), x) for i, x in enumerate(xs)],
                               "ts timestamp, a double")
    fitted = fit_scaler(df, ["a"], "minmax")
    scaled = apply_scaler(df, fitted, ["a"]).join(fitted, how="inner")
    back = scaled.select("a", "a_s", F.when(F.col("a_scale") != 0, unscale_column(
        F.col("a_s"), F.col("a_offset"), F.col("a_scale"))).otherwise(F.col("a_offset")).alias("b"))
    for row in back.collect():
        if row["a"] is None:
            assert row["a_s"] is None
        else:
            assert abs(row["a"] - row["b"]) <= 1e-6 * max(1.0, abs(row["a"]))


@settings(max_examples=15, deadline=None)
@given(values, st.floats(0.0, 0.3), st.floats(0.0, 0.3))
def test_winsorize_keeps_order_and_nulls(spark, xs, lower, upper):
    df = spark.createDataFrame([("Z", i, x) for i, x in enumerate(xs)], "zone string, i int, p double")
    out = sorted((r["i"], r["p"], r["w"]) for r in winsorize(df, ["zone"], "p", "w", lower, upper).collect())
    assert [i for i, _, _ in out] == list(range(len(xs)))
    pairs = [(p, w) for _, p, w in out if p is not None]
    assert all(w is None for _, p, w in out if p is None)
    ordered = sorted(pairs)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))



@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 60)), min_size=1, max_size=60))
def test_missing_runs_match_calendar_difference(spark, rows):
    from gridcast.operators.quality import missing_runs
    base = dt.datetime(2025, 3, 29)
    df = spark.createDataFrame([(s, base + dt.timedelta(hours=h)) for s, h in rows],
                               "site_id long, ts timestamp")
    got = sorted((r["site_id"], r["gap_start"], r["gap_end"], r["n_hours"])
                 for r in missing_runs(df, ["site_id"]).collect())
    want = []
    for site in sorted({s for s, _ in rows}):
        hours = sorted({h for s, h in rows if s == site})
        missing = [h for h in range(hours[0], hours[-1] + 1) if h not in set(hours)]
        start = None
        for i, h in enumerate(missing):
            if start is None:
                start = h
            if i + 1 == len(missing) or missing[i + 1] != h + 1:
                want.append((site, base + dt.timedelta(hours=start), base + dt.timedelta(hours=h),
                             h - start + 1))
                start = None
    assert got == sorted(want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 5), st.integers(0, 3),
                          st.integers(0, 3), st.one_of(st.none(), st.floats(-5, 5))),
                min_size=1, max_size=40))
def test_keep_latest_matches_brute_force(spark, rows):
    from gridcast.operators.dedup import keep_latest
    # (site, hour, call, batch) decides; rows equal on the ordering keys are made identical copies.
    canonical = {}
    for s, h, call, batch, v in rows:
        canonical.setdefault((s, h, call, batch), v)
    data = [(s, h, call, batch, canonical[(s, h, call, batch)]) for s, h, call, batch, _ in rows]
    df = spark.createDataFrame(data, "site int, hour int, call int, batch int, v double")
    got = sorted(tuple(r) for r in keep_latest(df, ["site", "hour"], ["call", "batch"]).collect())
    best = {}
    for row in data:
        key = row[:2]
        if key not in best or row[2:4] > best[key][2:4]:
            best[key] = row
    assert got == sorted(best.values())
