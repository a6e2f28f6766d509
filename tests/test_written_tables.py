"""Tables that jobs write beside what they return, and hours off the full hour."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from gridcast.plans.audits import archive_duplicate_report
from gridcast.plans.weather import archive_snapshot
from gridcast.plans.features import build_feature_table, per_zone, prepare_model_table
from gridcast.plans.weather import national_weather_forecast
from helpers import spark_rows


def test_jobs_write_their_tables(spark, small):
    run = tempfile.mkdtemp(prefix="written-")
    table = build_feature_table(spark, small, output=f"{run}/features")
    assert spark_rows(spark.read.parquet(f"{run}/features")) == spark_rows(table) != []
    audit = {r["input_name"]: r for r in spark.read.parquet(f"{run}/features-audit").collect()}
    assert set(audit) == {"weather_archive", "weather_forecast", "prices"}
    assert audit["weather_archive"]["removed_rows"] >= audit["weather_archive"]["repeated_keys"] > 0
    model = prepare_model_table(spark, small, output=f"{run}/model")
    assert spark.read.parquet(f"{run}/model").count() == model.count() == table.count()
    national_weather_forecast(spark, small, rejects_output=f"{run}/rejects")
    assert spark.read.parquet(f"{run}/rejects").where("reason is null").count() == 0


def test_a_reading_off_the_hour_removes_no_other(spark):
    times = [dt.datetime(2025, 5, 1, 0, 30)] + [dt.datetime(2025, 5, 1, h) for h in range(1, 24)]
    series = spark.createDataFrame([(t, 1.0) for t in times], "ts timestamp, gti double")
    zones = spark.createDataFrame([("A",), ("B",)], "zone string")
    assert per_zone(series, zones).count() == 2 * 23


def test_archive_partitions_grow_with_the_table(spark, small, monkeypatch, capsys):
    monkeypatch.setattr("gridcast.sources.tables.STORED_BYTES", 1_000)
    for job in (archive_snapshot, archive_duplicate_report):
        job(spark, small).explain()
        partitions = re.search(r"hashpartitioning\(site_id\S*, ts\S*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
        assert int(partitions[1]) > 20
