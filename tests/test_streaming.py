"""Streams and incremental merges: restarts and replays give the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from gridcast.plans import market, weather
from gridcast.sources.tables import read_table
from gridcast.streaming import archive_refresh as refresh
from gridcast.streaming.logs import append_batch
from gridcast.streaming.prices import batch_points, current_prices, stream_prices
from helpers import spark_rows


def _land(table, landing, days):
    for day in days:
        (table.where(F.to_date("fetched_at") == F.lit(day)).coalesce(1)
         .write.parquet(os.path.join(landing, f"day={day.isoformat()}")))


def _days(table):
    return sorted(r["d"] for r in table.select(F.to_date("fetched_at").alias("d")).distinct().collect())


def test_price_stream_restart_equals_batch(spark, small):
    run = tempfile.mkdtemp(prefix="price-stream-")
    payloads = read_table(spark, small, "market_payloads")
    areas = read_table(spark, small, "market_areas")
    days = _days(payloads)
    landing = os.path.join(run, "landing")
    paths = [os.path.join(run, p) for p in ("points", "rejects", "ckpt")]
    half = len(days) // 2
    _land(payloads, landing, days[:half])
    stream_prices(spark, os.path.join(landing, "*"), areas, *paths)
    _land(payloads, landing, days[half:])
    stream_prices(spark, os.path.join(landing, "*"), areas, *paths)
    assert spark_rows(current_prices(spark, paths[0])) == spark_rows(market.hourly_prices(spark, small))


def test_price_replay_changes_nothing(spark, small):
    run = tempfile.mkdtemp(prefix="price-replay-")
    payloads = read_table(spark, small, "market_payloads")
    points = batch_points(payloads, read_table(spark, small, "market_areas"))
    log = os.path.join(run, "points")
    append_batch(points, log, 0)
    once = spark_rows(current_prices(spark, log))
    append_batch(points, log, 0)
    assert spark_rows(current_prices(spark, log)) == once


def test_archive_refresh_is_idempotent(spark, small):
    run = tempfile.mkdtemp(prefix="archive-refresh-")
    payloads = read_table(spark, small, "weather_payloads")
    sites = read_table(spark, small, "weather_sites")
    first = refresh.refresh_archive(spark, read_table(spark, small, "weather_archive"), payloads,
                                    sites, os.path.join(run, "v1"), os.path.join(run, "r1"))
    second = refresh.refresh_archive(spark, first, payloads, sites, os.path.join(run, "v2"))
    assert spark_rows(first) == spark_rows(second)
    keys = first.groupBy("site_id", "ts").count().where("count > 1").count()
    assert keys == 0


def test_archive_refresh_keeps_old_rows(spark, small):
    run = tempfile.mkdtemp(prefix="archive-keep-")
    archive = read_table(spark, small, "weather_archive")
    merged = refresh.refresh_archive(spark, archive, read_table(spark, small, "weather_payloads"),
                                     read_table(spark, small, "weather_sites"),
                                     os.path.join(run, "v1"))
    old_keys = archive.select("site_id", "ts").distinct()
    assert old_keys.join(merged, ["site_id", "ts"], "left_anti").count() == 0
    snapshot = weather.archive_snapshot(spark, small)
    assert merged.count() >= snapshot.count()


def test_weather_stream_restart_keeps_history_over_forecast(spark, small):
    from gridcast.streaming.history_override import current_national_series, stream_weather_refresh
    run = tempfile.mkdtemp(prefix="weather-stream-")
    payloads = read_table(spark, small, "weather_payloads")
    sites = read_table(spark, small, "weather_sites")
    weights = read_table(spark, small, "region_weights")
    archive = read_table(spark, small, "weather_archive")
    days = _days(payloads)
    landing = os.path.join(run, "landing")
    paths = [os.path.join(run, p) for p in ("history", "forecast", "ckpt")]
    # Deliver the days newest first, in two runs of the stream.
    _land(payloads, landing, days[::-1][:2])
    stream_weather_refresh(spark, os.path.join(landing, "*"), sites, *paths)
    _land(payloads, landing, days[::-1][2:])
    stream_weather_refresh(spark, os.path.join(landing, "*"), sites, *paths)
    streamed = current_national_series(spark, archive, sites, weights, paths[0], paths[1])
    merged = refresh.merge_archive(archive, refresh.payload_archive_rows(payloads, sites))
    history = weather.build_national_history(merged, sites, weights)
    forecast = weather.build_national_forecast(
        weather.explode_weather(weather.classify_weather_payloads(
            payloads.where(F.col("endpoint") == "forecast")), "forecast"), sites, weights)
    batch = weather.build_stitched(history, forecast).select(*streamed.columns)
    assert spark_rows(streamed) == spark_rows(batch)
    history_hours = history.select("ts")
    assert (streamed.join(history_hours, "ts").where(F.col("source") != "history").count() == 0)


def test_all_arrived_weather_files_make_one_batch(spark, small):
    from gridcast.streaming.history_override import stream_weather_refresh
    run = tempfile.mkdtemp(prefix="weather-batch-")
    payloads = read_table(spark, small, "weather_payloads")
    _land(payloads, f"{run}/landing", _days(payloads))
    stream_weather_refresh(spark, f"{run}/landing/*", read_table(spark, small, "weather_sites"),
                           f"{run}/history", f"{run}/forecast", f"{run}/checkpoint", max_files=None)
    forecast = spark.read.parquet(f"{run}/forecast")
    assert [r["stream_batch"] for r in forecast.select("stream_batch").distinct().collect()] == [0]
    assert forecast.select("fetch_id", "pos").distinct().count() == weather.decode_forecast_payloads(spark, small).count()


def test_hours_are_shuffled_once_and_forecasts_ranked_only_without_history(spark, small):
    from gridcast.streaming.history_override import current_national_series, stream_weather_refresh
    run = tempfile.mkdtemp(prefix="weather-plan-")
    payloads, sites, weights, archive = (read_table(spark, small, t) for t in (
        "weather_payloads", "weather_sites", "region_weights", "weather_archive"))
    merged = refresh.merge_archive(archive, refresh.payload_archive_rows(payloads, sites))
    means = weather.build_national_history(merged, sites, weights)
    plan = means._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ts") == plan.count("Exchange hashpartitioning(") == 1

    _land(payloads, f"{run}/landing", _days(payloads))
    stream_weather_refresh(spark, f"{run}/landing/*", sites, f"{run}/history", f"{run}/forecast", f"{run}/checkpoint", max_files=None)
    series = current_national_series(spark, archive, sites, weights, f"{run}/history", f"{run}/forecast")
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Window ") < plan.index("LeftAnti")
