"""The archive by month: merges write what is new, versions stay readable, and the national change set adds up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.plans.weather import archive_snapshot, build_national_history
from gridcast.sources.tables import read_table
from gridcast.streaming.archive_refresh import archive_refresh, payload_archive_rows
from gridcast.streaming.monthly_archive import MonthlyArchive
from gridcast.streaming.national_changes import COLUMNS, national_weather_changes
from helpers import spark_rows


def same(a, b):
    assert spark_rows(a) == spark_rows(b.select(*a.columns))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merge_by_month(spark, data_root, name):
    folder = os.path.join(data_root, name)
    archive = MonthlyArchive(spark, tempfile.mkdtemp(prefix="months-"))
    stored = read_table(spark, folder, "weather_archive")
    assert len(archive.merge(stored)) > 1
    same(archive.read(), archive_snapshot(spark, folder))
    assert archive.merge(stored) == []

    before, day = archive.months(), dt.date(2026, 1, 4)
    rows = payload_archive_rows(read_table(spark, folder, "weather_payloads"), read_table(spark, folder, "weather_sites"))
    written = archive.merge(rows, day)
    assert 1 <= len(written) <= 3
    after = archive.months()
    assert {m for m in after if after[m] != before.get(m)} == set(written)
    same(archive.read(), archive_refresh(spark, folder))
    same(archive.read(day - dt.timedelta(1)), archive_snapshot(spark, folder))

    assert archive.merge(rows, day) == [] and archive.months() == after
    assert archive.versions().agg(F.max("version")).first()[0] == 2


def test_older_rows_never_win(spark):
    """Made-up rows: one site hour, fetched three times."""
    archive = MonthlyArchive(spark, tempfile.mkdtemp(prefix="months-"))
    names = "site_id long, ts timestamp, temperature double, wind_speed double, api_call_ts timestamp, batch_id long"

    def rows(value, fetched, batch):
        found = spark.createDataFrame([(1, dt.datetime(2025, 3, 1), value, float("nan"), fetched, batch)], names)
        return found.withColumns({c: F.lit(None) for c in ("region", "lat", "lon", "sunshine_s", "gti", "lat_api", "lon_api",
                                                           "elevation", "generationtime_ms")})

    days = [dt.date(2025, 3, d) for d in (2, 3, 4, 5)]
    noon = [dt.datetime(2025, 3, d, 12) for d in (2, 3, 4)]
    assert archive.merge(rows(5.0, noon[1], 1), days[0])
    assert not archive.merge(rows(4.0, noon[0], 9), days[1])
    assert archive.merge(rows(5.0, noon[1], 2), days[2])
    assert archive.merge(rows(None, noon[2], 1), days[3])
    assert [archive.read(d).first()["temperature"] for d in days] == [5.0, 5.0, 5.0, None]
    assert [[tuple(r)[2:] for r in archive.changes(d).collect()] for d in days] == [[(True, False)], [], [], [(False, True)]]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_add_up_to_a_full_rebuild(spark, data_root, name):
    folder = os.path.join(data_root, name)
    store = tempfile.mkdtemp(prefix="changes-")
    changes = national_weather_changes(spark, folder, store).cache()
    assert changes.columns == COLUMNS and changes.count() == changes.select("refresh_date", "ts").distinct().count() > 0

    sites, weights = read_table(spark, folder, "weather_sites"), read_table(spark, folder, "region_weights")
    values = COLUMNS[4:]
    last = changes.groupBy("ts").agg(F.max_by(F.struct(*values), "refresh_date").alias("v")).select("ts", "v.*")
    unchanged = build_national_history(archive_snapshot(spark, folder), sites, weights).select("ts", *values)
    rebuilt = build_national_history(archive_refresh(spark, folder), sites, weights).select("ts", *values)
    same(last.union(unchanged.join(last, "ts", "left_anti")), rebuilt)

    rows, files = spark_rows(changes), sorted(os.listdir(f"{store}/changes"))
    assert spark_rows(national_weather_changes(spark, folder, store)) == rows
    assert sorted(os.listdir(f"{store}/changes")) == files


def test_changes_broadcast_no_month(spark, small, capsys):
    """A month on disk looks small enough to broadcast, but is many times larger in memory."""
    archive = MonthlyArchive(spark, tempfile.mkdtemp(prefix="months-"))
    archive.merge(read_table(spark, small, "weather_archive"))
    rows = payload_archive_rows(read_table(spark, small, "weather_payloads"), read_table(spark, small, "weather_sites"))
    archive.merge(rows, dt.date(2026, 1, 4))
    archive.changes(dt.date(2026, 1, 4)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
