"""Weather normals, site influence and the forecast revision stream against direct versions."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.plans.influence import site_influence
from gridcast.plans.normals import LEVELS, normals, weather_normals
from gridcast.plans.weather import archive_snapshot, decode_forecast_payloads, national_weather_history
from gridcast.sources.tables import read_table
from gridcast.streaming.forecast_revisions import forecast_revisions, revise, stream_forecast_revisions
from helpers import spark_rows
from test_streaming import _days, _land

MEASURES = ["temperature", "wind_speed", "sunshine_s", "gti"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_normals_are_near_the_exact_quantiles(spark, data_root, name):
    folder, store = os.path.join(data_root, name), tempfile.mkdtemp(prefix="normals-") + "/months"
    values = (archive_snapshot(spark, folder).drop("region").join(read_table(spark, folder, "weather_sites"), "site_id")
              .select("region", "ts", *MEASURES).toPandas().melt(["region", "ts"], MEASURES, "measure").dropna())
    all_months = weather_normals(spark, folder, store=store).toPandas()
    first = values["ts"].min().to_period("M").to_timestamp().date()
    one_month = normals(spark.read.parquet(store), first, first).toPandas()
    for found, rows in ((all_months, values), (one_month, values[values["ts"] < pd.Timestamp(first) + pd.DateOffset(months=1)])):
        groups = {k: np.sort(v["value"]) for k, v in rows.groupby(["region", "measure", rows["ts"].dt.month, rows["ts"].dt.hour])}
        assert len(found) == len(groups)
        for r in found.itertuples():
            exact = groups[r.region, r.measure, r.month, r.hour]
            assert r.n_values == len(exact) and r.low <= r.middle <= r.high
            for level, q in LEVELS.items():
                low, high = np.searchsorted(exact, getattr(r, level), "left"), np.searchsorted(exact, getattr(r, level), "right") - 1
                assert low <= high and low - 1 - 0.005 * len(exact) <= q * (len(exact) - 1) <= high + 1 + 0.005 * len(exact)


def test_influence_is_the_change_without_the_site(spark, small):
    found = {r["site_id"]: r for r in site_influence(spark, small).collect()}
    assert len(found) == read_table(spark, small, "weather_sites").count()
    for site in sorted(found)[:3]:
        folder = tempfile.mkdtemp(prefix="without-site-")
        for table in ("weather_archive", "weather_sites", "region_weights"):
            rows = read_table(spark, small, table)
            (rows.where(F.col("site_id") != site) if table == "weather_archive" else rows).write.parquet(f"{folder}/{table}.parquet")
        hours = archive_snapshot(spark, small).where(F.col("site_id") == site).select("ts").toPandas()["ts"]
        full, rest = (national_weather_history(spark, f).toPandas().set_index("ts")[["gti_weighted", "wind_weighted"]] for f in (small, folder))
        moved = np.sqrt(((full.loc[hours] - rest.reindex(hours).fillna(0)) ** 2).mean())
        got = found[site]
        assert got["n_hours"] == len(hours)
        assert [got["sun_influence"], got["wind_influence"]] == pytest.approx(moved.tolist(), abs=1e-9)


def revisions(spark, folder):
    """(region, measure, ts, day) -> (pairs, mean before, mean after, largest change), with plain Python."""
    regions = {r["site_id"]: r["region"] for r in read_table(spark, folder, "weather_sites").collect()}
    last, pairs = {}, {}
    rows = decode_forecast_payloads(spark, folder).where("ts >= fetched_at").collect()
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"], r["pos"])):
        for measure in MEASURES:
            if r[measure] is not None and r["site_id"] in regions:
                key = r["site_id"], measure, r["ts"]
                if key in last:
                    pairs.setdefault((regions[key[0]], measure, r["ts"], r["fetched_at"].date()), []).append((last[key], r[measure]))
                last[key] = r[measure]
    return {k: (len(v), np.mean([a for a, _ in v]), np.mean([b for _, b in v]), max(abs(b - a) for a, b in v)) for k, v in pairs.items()}


@pytest.mark.parametrize("name, files", [("sf0.01", 1), ("odd", 2)])
def test_revisions_after_a_restart(spark, data_root, name, files):
    folder, run = os.path.join(data_root, name), tempfile.mkdtemp(prefix="revisions-")
    payloads = read_table(spark, folder, "weather_payloads")
    days = _days(payloads)
    for part in (days[:2], [], days[2:]):
        _land(payloads, f"{run}/landing", part)
        stream_forecast_revisions(spark, f"{run}/landing/*", f"{run}/pairs", f"{run}/rejects", f"{run}/checkpoint", files)
    got = forecast_revisions(spark.read.parquet(f"{run}/pairs"), read_table(spark, folder, "weather_sites")).collect()
    expected = revisions(spark, folder)
    assert len(got) == len(expected) > 0
    for r in got:
        assert tuple(r)[4:] == pytest.approx(expected[tuple(r)[:4]])
    rejected = spark.read.parquet(f"{run}/rejects")
    assert rejected.where("reason is null").count() == 0 < rejected.count()
    assert len(spark_rows(rejected)) <= payloads.where("endpoint = 'forecast'").count()


def test_one_call_revises_many_sites():
    def refresh(at, fetch_id, values):
        """Both sites forecast noon and 13:00 of 2 January; the measures are the same number."""
        rows = [(site, at, fetch_id + site, pos, pd.Timestamp(f"2026-01-02 {12 + pos}:00").value // 1000, *[v] * 4)
                for site in (1, 2) for pos, v in enumerate(values[site])]
        return pd.DataFrame(rows, columns=["site_id", "fetched_at", "fetch_id", "pos", "ts", *MEASURES]).astype({"fetched_at": "datetime64[ns]"})

    state = SimpleNamespace(hasTimedOut=False, exists=False, getCurrentWatermarkMs=lambda: 0, setTimeoutTimestamp=lambda ms: None)
    state.update = lambda new: vars(state).update(exists=True, get=new)
    first = refresh("2026-01-01 03:00", 10, {1: [1.0, None], 2: [5.0, 6.0]})
    second = refresh("2026-01-01 09:00", 20, {1: [2.0, 3.0], 2: [None, 8.0]})
    third = refresh("2026-01-02 12:30", 30, {1: [None, 4.0], 2: [None, 9.0]})

    def pairs(*frames):
        found = pd.concat(revise((0,), iter(frames), state))
        return sorted(zip(found["site_id"], found["gti_before"], found["gti_after"]))

    assert pairs(second, first, first) == [(1, 1.0, 2.0), (2, 6.0, 8.0)]
    assert pairs(second, third) == [(1, 3.0, 4.0), (2, 8.0, 9.0)]
    assert not list(revise((0,), iter([third]), state))
    held = np.frombuffer(state.get[1], "i8").reshape(2, -1)[:, 1]
    assert set(held) == {pd.Timestamp("2026-01-02 13:00").value // 1000}
