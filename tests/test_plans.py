"""Physical plans: Catalyst-only jobs run without Python, scans read only the
columns they need, and filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from gridcast.plans import audits, features, market, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

CATALYST_JOBS = {
    "archive_snapshot": weather.archive_snapshot,
    "national_weather_history": weather.national_weather_history,
    "national_weather_forecast": weather.national_weather_forecast,
    "hourly_prices": market.hourly_prices,
    "hourly_generation": market.hourly_generation,
    "payload_rejects": market.payload_rejects,
    "archive_gap_report": audits.archive_gap_report,
    "fetch_status_report": audits.fetch_status_report,
    "zone_weather_price_hourly": features.zone_weather_price_hourly,
    "price_resample": market.price_resample,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CATALYST_JOBS))
def test_no_python_in_plan(spark, small, name):
    plan = _plan(CATALYST_JOBS[name](spark, small))
    assert not [node for node in PYTHON_NODES if node in plan]


def _read_schema(plan: str, table: str) -> list[list[str]]:
    """Columns each scan of ``table`` outputs (the scan's attribute list)."""
    schemas = []
    for line in plan.splitlines():
        if f"/{table}.parquet" in line:
            match = re.search(r"FileScan parquet \[([^\]]*)\]", line)
            if match:
                schemas.append([a.split("#")[0] for a in match.group(1).split(",")])
    return schemas


def test_history_scan_prunes_columns(spark, small):
    plan = _plan(weather.national_weather_history(spark, small))
    (columns,) = _read_schema(plan, "weather_archive")
    assert set(columns) == {"site_id", "ts", "temperature", "wind_speed", "sunshine_s", "gti",
                            "api_call_ts", "batch_id"}


def test_endpoint_filter_reaches_scan(spark, small):
    plan = _plan(weather.national_weather_forecast(spark, small))
    scan = next(line for line in plan.splitlines() if "/weather_payloads.parquet" in line)
    assert "EqualTo(endpoint,forecast)" in scan


def test_payload_body_parsed_once(spark, small):
    plan = _plan(weather.national_weather_forecast(spark, small))
    assert plan.count("from_json") == 1
