"""Hand-built inputs with known answers for the core operators.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.numbers import german_money
from gridcast.functions.timefmt import from_wall_clock, local_wall_clock
from gridcast.operators import metrics
from gridcast.operators.profiles import peak_profile, wind_band, wind_scenario
from gridcast.operators.quality import duplicate_counts, missing_runs, span_report
from gridcast.operators.resample import hourly_mean, resample_mean
from gridcast.operators.scaling import apply_scaler, fit_scaler
from gridcast.operators.sequences import sequence_samples
from gridcast.operators.winsorize import winsorize
from gridcast.plans.audits import build_backfill_plan, build_coordinate_drift
from gridcast.plans.weather import build_national_history, build_stitched
from gridcast.plans.workbooks import build_annual_shares
from gridcast.sources.schemas import WEATHER_ARCHIVE
from gridcast.sources.weather_payloads import hub_height_wind
from gridcast.streaming.archive_refresh import merge_archive

T0 = dt.datetime(2025, 6, 1, 12, 0)


def _ts(hours: float, base=dt.datetime(2025, 1, 1)) -> dt.datetime:
    return base + dt.timedelta(hours=hours)


def _archive_rows(spark, rows):
    """(site_id, ts, gti, wind, api_call_ts, batch_id) -> archive-shaped rows."""
    full = [(s, "X", 50.0, 8.0, ts, 1.0, w, 0.0, g, 50.0, 8.0, 100.0, 1.0, call, b)
            for s, ts, g, w, call, b in rows]
    return spark.createDataFrame(full, WEATHER_ARCHIVE)


def _weights(spark, year):
    return spark.createDataFrame(
        [(year, "A", 0.75, 0.2), (year, "B", 0.25, 0.3), (year, "C", None, 0.5)],
        "year int, region string, sun_weight double, wind_weight double")


def _sites(spark):
    return spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C")],
                                 "site_id long, region string")


@pytest.mark.parametrize("year,missing_year,gti_w,wind_w", [
    (2025, "zero", 250.0, 37.0), (2026, "zero", 0.0, 0.0),
    (2025, "latest", 250.0, 37.0), (2027, "latest", 250.0, 37.0), (2024, "latest", 0.0, 0.0)])
def test_region_means_then_weights(spark, year, missing_year, gti_w, wind_w):
    ts = dt.datetime(year, 3, 1, 12)
    call = ts + dt.timedelta(days=1)
    snapshot = _archive_rows(spark, [(1, ts, 100.0, 10.0, call, 1), (2, ts, 300.0, 20.0, call, 2),
                                     (3, ts, 400.0, 30.0, call, 3), (4, ts, 600.0, 50.0, call, 4)])
    row = build_national_history(snapshot, _sites(spark), _weights(spark, 2025), missing_year).first()
    assert row["gti_weighted"] == pytest.approx(gti_w)
    assert row["wind_weighted"] == pytest.approx(wind_w)
    assert row["gti"] == pytest.approx(400.0)


def test_hub_height_wind(spark):
    df = spark.createDataFrame([(10.0, 20.0), (None, 20.0), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(hub_height_wind(F.col("a"), F.col("b"))).collect()]
    assert got == [15.0, 20.0, None]


def test_hourly_mean_keeps_empty_hours(spark):
    base = dt.datetime(2025, 1, 1)
    points = spark.createDataFrame(
        [("Z", base + dt.timedelta(minutes=m), v) for m, v in ((0, 10.0), (15, 20.0), (30, 30.0),
                                                              (45, 40.0), (120, -5.0))],
        "zone string, instant timestamp, price double")
    got = {r["ts"]: (r["price"], r["n_values"])
           for r in hourly_mean(points, ["zone"], "price", "price").collect()}
    assert got == {base: (25.0, 4), _ts(1): (None, 0), _ts(2): (-5.0, 1)}


def test_weekly_resample_labels_closing_sunday(spark):
    rows = spark.createDataFrame([("Z", dt.datetime(2025, 1, 1, 8), 1.0),
                                  ("Z", dt.datetime(2025, 1, 5, 10, 45), 2.0),
                                  ("Z", dt.datetime(2025, 1, 6, 1), 3.0)],
                                 "zone string, ts timestamp, price double")
    got = {r["period_end"]: r["price"]
           for r in resample_mean(rows, ["zone"], "price", ["week"]).collect()}
    assert got == {dt.date(2025, 1, 5): 1.5, dt.date(2025, 1, 12): 3.0}


def test_stitch_keeps_whole_history_row(spark):
    schema = "ts timestamp, temperature double, source string"
    history = spark.createDataFrame([(_ts(0), 1.0, "history"), (_ts(1), None, "history")], schema)
    forecast = spark.createDataFrame([(_ts(1), 8.0, "forecast"), (_ts(2), 9.0, "forecast")], schema)
    for c in ("wind_speed", "wind_speed_80m", "wind_speed_120m", "sunshine_s", "gti",
              "sun_weight", "wind_weight", "sunshine_weighted", "gti_weighted", "wind_weighted"):
        history = history.withColumn(c, F.lit(None).cast("double"))
        forecast = forecast.withColumn(c, F.lit(None).cast("double"))
    got = {r["ts"]: (r["temperature"], r["source"])
           for r in build_stitched(history, forecast).collect()}
    assert got == {_ts(0): (1.0, "history"), _ts(1): (None, "history"), _ts(2): (9.0, "forecast")}


def test_upsert_keeps_newest_and_is_idempotent(spark):
    old_call, new_call = _ts(24), _ts(48)
    stored = _archive_rows(spark, [(1, _ts(0), 1.0, 0.0, old_call, 1),
                                   (1, _ts(1), 2.0, 0.0, old_call, 1)])
    new = _archive_rows(spark, [(1, _ts(1), 5.0, 0.0, new_call, 2),
                                (1, _ts(2), 6.0, 0.0, new_call, 2),
                                (1, _ts(2), 6.0, 0.0, new_call, 2)])
    merged = merge_archive(stored, new)
    got = sorted((r["ts"], r["gti"]) for r in merged.collect())
    assert got == [(_ts(0), 1.0), (_ts(1), 5.0), (_ts(2), 6.0)]
    again = sorted((r["ts"], r["gti"]) for r in merge_archive(merged, new).collect())
    assert again == got


def test_gaps_and_duplicates(spark):
    df = spark.createDataFrame([(1, _ts(0)), (1, _ts(1)), (1, _ts(1)), (1, _ts(4))],
                               "site_id long, ts timestamp")
    runs = missing_runs(df, ["site_id"]).collect()
    assert [(r["gap_start"], r["gap_end"], r["n_hours"]) for r in runs] == [(_ts(2), _ts(3), 2)]
    span = span_report(df, ["site_id"]).first()
    assert (span["expected_hours"], span["present_hours"], span["missing_hours"]) == (5, 3, 2)
    dup = duplicate_counts(df, ["site_id"]).first()
    assert (dup["n_rows"], dup["n_keys"], dup["n_removed"], dup["n_copies"]) == (4, 3, 1, 1)


def test_winsorize_order_statistics(spark):
    rows = [("Z", float(v)) for v in range(1, 1001)] + [("Z", None)]
    df = spark.createDataFrame(rows, "zone string, price double")
    out = winsorize(df, ["zone"], "price", "w", keep_bounds=True)
    bounds = out.select("lower", "upper").distinct().collect()
    assert [(b["lower"], b["upper"]) for b in bounds] == [(3.0, 998.0)]
    assert out.where(F.col("price").isNull()).first()["w"] is None
    small = spark.createDataFrame([("Z", float(v)) for v in range(1, 500)], "zone string, price double")
    assert winsorize(small, ["zone"], "price", "w").where("w != price").count() == 0


def test_peak_profile_and_solar_scenario(spark):
    ts1, ts2 = dt.datetime(2025, 6, 1, 10), dt.datetime(2025, 6, 1, 11)
    df = spark.createDataFrame([(ts1, 0.0), (ts1, 0.05), (ts1, 0.1), (ts2, 0.05), (ts2, 200.0),
                                (ts2, 500.0), (ts2, None)], "ts timestamp, gti_weighted double")
    got = {r["hour"]: r["gti_peak"] for r in peak_profile(df).collect()}
    assert got == {10: 0.0, 11: 500.0}
    assert [0.6 * got[10], 0.6 * got[11]] == [0.0, 300.0]


def test_wind_band_and_wind_scenario(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, d, 3), v) for d, v in
                                zip(range(1, 7), (1.0, 2.0, 3.0, 4.0, 10.0, None))],
                               "ts timestamp, wind_weighted double")
    band = wind_band(df).first()
    assert band["wind_min"] == pytest.approx(1.0004)
    assert band["wind_max"] == pytest.approx(9.976)
    assert band["n_values"] == 5
    factors = spark.createDataFrame([(0.0,), (0.5,), (1.25,)], "f double")
    sims = [r[0] for r in factors.select(wind_scenario(F.lit(1.0004), F.lit(9.976), F.col("f")))
            .collect()]
    assert sims == pytest.approx([0.0, 5.4882, 12.2199])


@pytest.mark.parametrize("kind,expected", [("minmax", ([0.0, 1.0], [0.0, 0.0])),
                                           ("standard", ([-1.0, 1.0], [0.0, 0.0]))])
def test_scalers(spark, kind, expected):
    df = spark.createDataFrame([(_ts(0), 1.0, 5.0), (_ts(1), 3.0, 5.0), (_ts(2), None, None)],
                               "ts timestamp, a double, b double")
    fitted = fit_scaler(df, ["a", "b"], kind)
    out = apply_scaler(df, fitted, ["a", "b"]).orderBy("ts").collect()
    assert [r["a_s"] for r in out[:2]] == expected[0]
    assert [r["b_s"] for r in out[:2]] == expected[1]
    assert out[2]["a_s"] is None


def test_sequence_samples(spark):
    rows = spark.createDataFrame([(_ts(i), float(i), 0.0, 0, float(i)) for i in range(10)],
                                 "ts timestamp, gti_weighted double, wind_weighted double, "
                                 "is_weekend int, price_winsorized double")
    samples = sequence_samples(rows, 3, 2).orderBy("first_ts").collect()
    assert len(samples) == 6
    assert [x["gti_weighted"] for x in samples[0]["x"]] == [0.0, 1.0, 2.0]
    assert samples[0]["y"] == 4.0 and samples[-1]["y"] == 9.0
    assert [x["gti_weighted"] for x in samples[-1]["x"]] == [5.0, 6.0, 7.0]


def test_scorecard_and_losses(spark):
    pairs = spark.createDataFrame([("m", a, p) for a, p in zip((10.0, 20.0, 30.0, 40.0),
                                                               (12.0, 18.0, 33.0, 39.0))],
                                  "model string, actual double, prediction double")
    card = metrics.scorecard(pairs, ["model"]).first()
    assert card["rmse"] == pytest.approx(2.121320, abs=1e-6)
    assert card["mae"] == pytest.approx(2.0)
    assert card["r2"] == pytest.approx(0.964)
    assert card["residual_std"] == pytest.approx(2.380476, abs=1e-6)
    assert card["market_std"] == pytest.approx(12.909944, abs=1e-6)
    assert card["relative_rmse"] == pytest.approx(0.164317, abs=1e-6)
    assert metrics.error_metrics(pairs, ["model"]).first()["mse"] == pytest.approx(4.5)
    errors = spark.createDataFrame([("m", 0.5, 0.0), ("m", -2.0, 0.0), ("m", None, 1.0)],
                                   "model string, actual double, prediction double")
    loss = metrics.loss_summary(errors, ["model"]).first()
    assert (loss["n"], loss["mse_loss"], loss["mae_loss"], loss["huber_loss"]) == \
        (2, 2.125, 1.25, 0.8125)


def test_r2_edge_cases(spark):
    same = spark.createDataFrame([("m", 5.0, 5.0), ("m", 5.0, 5.0)],
                                 "model string, actual double, prediction double")
    off = spark.createDataFrame([("m", 5.0, 4.0), ("m", 5.0, 6.0)],
                                "model string, actual double, prediction double")
    assert metrics.error_metrics(same, ["model"]).first()["r2"] == 1.0
    assert metrics.error_metrics(off, ["model"]).first()["r2"] == 0.0


def test_local_time_is_not_a_key(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),)],
                               "ts timestamp")
    got = [r[0] for r in df.select(local_wall_clock(F.col("ts"))).collect()]
    assert got == [dt.datetime(2025, 10, 26, 2, 30)] * 2


def test_wall_clock_gap_and_overlap(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 2, 30),), (dt.datetime(2025, 10, 26, 2, 0),),
                                (dt.datetime(2025, 7, 1, 12, 0),)], "local timestamp_ntz")
    got = [r[0] for r in df.select(from_wall_clock(F.col("local"))).collect()]
    assert got == [dt.datetime(2025, 3, 30, 1, 0), None, dt.datetime(2025, 7, 1, 10, 0)]


def test_coordinate_drift(spark):
    rows = [(1, 1, 50.0, 8.0, 50.10, 8.0), (2, 2, 50.0, 8.0, 50.12, 8.0),
            (3, 3, 50.0, 8.0, None, 8.0), (4, 4, 50.0, 8.0, 50.11, 8.0)]
    df = spark.createDataFrame(rows, "site_id long, batch_id long, lat double, lon double, "
                                     "lat_api double, lon_api double")
    got = {r["site_id"]: r["drifted"] for r in build_coordinate_drift(df).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False}


def test_backfill_plan_windows(spark):
    sites = spark.createDataFrame([(1, "A", 50.0, 8.0), (2, "A", 50.0, 8.0), (3, "A", 50.0, 8.0)],
                                  "site_id long, region string, lat double, lon double")
    archive = spark.createDataFrame([(2, dt.datetime(2025, 6, 5, 23)), (3, dt.datetime(2025, 6, 8, 23))],
                                    "site_id long, ts timestamp")
    plan = build_backfill_plan(sites, archive, dt.datetime(2025, 6, 10)).collect()
    got = {r["site_id"]: (r["start_date"], r["end_date"]) for r in plan}
    assert got == {1: (dt.date(2024, 5, 4), dt.date(2025, 6, 8)),
                   2: (dt.date(2025, 6, 5), dt.date(2025, 6, 8))}


def test_german_money(spark):
    df = spark.createDataFrame([(1234.5,), (-3.456,), (None,), (1234567.005,)], "p double")
    got = [r[0] for r in df.select(german_money(F.col("p"))).collect()]
    assert got == ["1.234,50 €", "-3,46 €", None, "1.234.567,01 €"]


def test_annual_shares_cleaning(spark):
    cells = [("up/annual_shares_x.xlsx", 0, r, c, v) for r, c, v in [
        (0, 0, "title"), (2, 0, "2016.0"), (2, 1, "n/a"), (2, 2, " 40.5 "),
        (3, 0, "2014"), (3, 1, "1"), (3, 2, "2"),
        (4, 0, "2017"), (4, 1, "  "), (4, 2, "3"),
        (5, 0, "2018.5"), (5, 1, "1"), (5, 2, "2"),
        (6, 0, "2019"), (6, 1, "12,5"), (6, 2, "7")]]
    cells.append(("up/other.xlsx", 0, 2, 0, "2020"))
    df = spark.createDataFrame(cells, "workbook string, sheet int, row int, col int, value string")
    got = sorted((r["year"], r["category"], r["share"]) for r in build_annual_shares(df).collect())
    assert got == [(2016, "generation", 40.5), (2016, "load", None),
                   (2019, "generation", 7.0), (2019, "load", None)]


def test_align_series_outer_and_inner(spark):
    from gridcast.operators.series import align_series
    a = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, 400000), 1.0), (_ts(1), 2.0)],
                              "ts timestamp, a double")
    b = spark.createDataFrame([(_ts(0), 10.0), (_ts(2), 30.0)], "ts timestamp, b double")
    outer = sorted((r["ts"], r["a"], r["b"]) for r in align_series([a, b]).collect())
    assert outer == [(_ts(0), 1.0, 10.0), (_ts(1), 2.0, None), (_ts(2), None, 30.0)]
    assert align_series([a, b], "inner").count() == 1
    with pytest.raises(ValueError):
        align_series([a, b], "left")


def test_skip_first_rows_and_combined_feature(spark):
    from gridcast.operators.series import combined_feature, skip_first_rows
    df = spark.createDataFrame([("Z", _ts(i), float(i), 1.0) for i in range(5)] + [("Y", _ts(0), 9.0, 1.0)],
                               "zone string, ts timestamp, gti_weighted double, wind_weighted double")
    kept = skip_first_rows(df, 2, ["zone"])
    assert sorted((r["zone"], r["gti_weighted"]) for r in kept.collect()) == [("Z", 2.0), ("Z", 3.0), ("Z", 4.0)]
    got = combined_feature(df, 2.0, 0.5).where("zone = 'Z'").orderBy("ts").first()["combined"]
    assert got == 2.0


def test_to_utc_reads_wall_clock(spark):
    from gridcast.operators.series import to_utc
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 12, 0),)], "t timestamp_ntz")
    assert df.select(to_utc(F.col("t"), "Europe/Berlin")).first()[0] == dt.datetime(2025, 7, 1, 10, 0)
    assert df.select(to_utc(F.col("t"))).first()[0] == dt.datetime(2025, 7, 1, 12, 0)


def test_dimension_tables_from_mappings(spark):
    from gridcast.sources.dimensions import sites_from_mapping, weights_from_mappings
    sites = spark.createDataFrame([({"B": [[1.0, 2.0]], "A": [[3.0, 4.0], [5.0, 6.0]]},)],
                                  "sites map<string, array<array<double>>>")
    got = [tuple(r) for r in sites_from_mapping(sites).orderBy("site_id").collect()]
    assert got == [(1, "A", 3.0, 4.0), (2, "A", 5.0, 6.0), (3, "B", 1.0, 2.0)]
    sun = spark.createDataFrame([({2025: {"A": 0.6, "B": 0.4}},)], "weights map<int, map<string, double>>")
    wind = spark.createDataFrame([({2025: {"A": 0.5, "B": 0.3, "SEA": 0.2}},)],
                                 "weights map<int, map<string, double>>")
    rows = sorted(tuple(r) for r in weights_from_mappings(sun, wind).collect())
    assert rows == [(2025, "A", 0.6, 0.5), (2025, "B", 0.4, 0.3), (2025, "SEA", None, 0.2)]


def test_describe_series(spark):
    from gridcast.operators.profiles import describe
    df = spark.createDataFrame([("Z", float(v)) for v in (1, 2, 3, 4)] + [("Z", None)],
                               "zone string, price double")
    row = describe(df, ["price"], ["zone"]).first()
    assert (row["price_count"], row["price_mean"], row["price_min"], row["price_max"]) == (4, 2.5, 1.0, 4.0)
    assert (row["price_q25"], row["price_q50"], row["price_q75"]) == (1.75, 2.5, 3.25)
    assert row["price_std"] == pytest.approx(1.2909944)


def test_monthly_and_yearly_resample_fill_gaps(spark):
    rows = spark.createDataFrame([("Z", dt.datetime(2024, 1, 31, 5), 1.0),
                                  ("Z", dt.datetime(2024, 3, 1, 5), 3.0),
                                  ("Z", dt.datetime(2026, 7, 1, 0), 5.0)],
                                 "zone string, ts timestamp, price double")
    out = resample_mean(rows, ["zone"], "price", ["month", "year", "day"])
    months = [(r["period_end"], r["price"], r["n_hours"])
              for r in out.where("freq = 'month'").orderBy("period_end").collect()]
    assert months[:3] == [(dt.date(2024, 1, 31), 1.0, 1), (dt.date(2024, 2, 29), None, 0),
                          (dt.date(2024, 3, 31), 3.0, 1)]
    assert len(months) == 31 and months[-1] == (dt.date(2026, 7, 31), 5.0, 1)
    years = [(r["period_end"], r["n_hours"]) for r in out.where("freq = 'year'").orderBy("period_end").collect()]
    assert years == [(dt.date(2024, 12, 31), 2), (dt.date(2025, 12, 31), 0), (dt.date(2026, 12, 31), 1)]
    days = out.where("freq = 'day'")
    assert days.count() == (dt.date(2026, 7, 1) - dt.date(2024, 1, 31)).days + 1
    assert days.where("n_hours > 0").count() == 3


def test_cluster_settings():
    from gridcast.session import cluster_settings
    conf = cluster_settings(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 * 1024
    with pytest.raises(ValueError):
        cluster_settings(0)


def test_empty_hourly_arrays_give_no_rows(spark):
    """A service answer without hours, made up for the test."""
    from gridcast.sources.schemas import WEATHER_PAYLOADS
    from gridcast.sources.weather_payloads import classify_weather_payloads, explode_weather
    names = ("time", "temperature_2m", "sunshine_duration", "global_tilted_irradiance", "wind_speed_100m")
    body = '{"latitude": 1, "longitude": 2, "hourly": {%s}}' % ", ".join(f'"{n}": []' for n in names)
    row = {"fetch_id": 1, "site_id": 1, "endpoint": "archive", "status": 200, "body": body}
    payloads = spark.createDataFrame([tuple(row.get(f.name) for f in WEATHER_PAYLOADS.fields)],
                                     ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WEATHER_PAYLOADS.fields))
    assert explode_weather(classify_weather_payloads(payloads), "archive").count() == 0


def test_only_decimal_text_is_a_number(spark):
    from pyspark.sql import functions as F

    from gridcast.functions.numbers import parse_decimal
    texts = ["12", " 1.5\t", "-.5", "12d", "1.5f", "0x1p3", "NaN", "Infinity", "1,5", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal(F.col("t"))).collect()
    assert [r[0] for r in found] == [12.0, 1.5, -0.5] + [None] * 7


def test_start_after_the_default_end_is_an_error(spark, small):
    import pytest

    from gridcast.plans.market import market_request_plan
    with pytest.raises(ValueError, match="after end_date"):
        market_request_plan(spark, small, start_date="2030-01-01")


def test_weather_is_spread_over_any_number_of_zones(spark):
    from pyspark.sql import functions as F

    from gridcast.plans.features import per_zone
    series = spark.range(3).select((F.lit("2025-01-01").cast("timestamp") + F.make_dt_interval(hours="id")).alias("ts"))
    prices = spark.range(1001).select(F.concat(F.lit("Z-"), "id").alias("zone"))
    assert per_zone(series, prices).distinct().count() == 3003


def test_capture_price_weighs_hours_by_output(spark):
    from gridcast.plans.market import build_capture_prices
    hours = [dt.datetime(2025, 1, 1, h) for h in range(3)]
    prices = spark.createDataFrame([("AB-1", hours[0], 50.0), ("AB-1", hours[1], 10.0), ("AB-1", hours[2], None)],
                                   "zone string, ts timestamp, price double")
    output = spark.createDataFrame([("ab", "Solar", hours[0], 10.0), ("ab", "Solar", hours[1], 30.0),
                                    ("ab", "Solar", hours[2], 99.0), ("ab", "Load", hours[0], 0.0)],
                                   "country string, production_type string, ts timestamp, mw double")
    got = {r["production_type"]: tuple(r)[3:] for r in build_capture_prices(prices, output).collect()}
    assert got["Solar"] == (2, 40.0, 30.0, 20.0, 20.0 / 30.0)
    assert got["Load"] == (1, 0.0, 50.0, None, None)
