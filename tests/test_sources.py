"""Fetching with an injected transport, and reading .xlsx workbooks."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile
import zipfile
from urllib.parse import parse_qs, urlparse

from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridcast.plans.workbooks import build_annual_shares
from gridcast.sources.fetch import FetchPolicy, fetch_payloads, weather_requests
from gridcast.sources.spreadsheets import read_workbooks, scan_workbooks
from gridcast.sources.weather_payloads import classify_weather_payloads, explode_weather


class FlakyTransport:
    """Made-up service for the test: the first call per URL fails with 502,
    later calls answer with a one-day history body."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url):
        n = self.calls.get(url, 0) + 1
        self.calls[url] = n
        if n == 1:
            return 502, "<html>bad gateway</html>"
        query = parse_qs(urlparse(url).query)
        day = query["start_date"][0]
        times = [f"{day}T{h:02d}:00" for h in range(24)]
        body = {"latitude": float(query["latitude"][0]), "longitude": float(query["longitude"][0]),
                "elevation": 10.0, "generationtime_ms": 1.0,
                "hourly": {"time": times, "temperature_2m": [1.0] * 24,
                           "wind_speed_100m": [2.0] * 24, "sunshine_duration": [0.0] * 24,
                           "global_tilted_irradiance": [None] * 24}}
        return 200, json.dumps(body)


def test_fetch_retries_then_decodes(spark):
    # The transport lives in this test module, which workers cannot import.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    plan = spark.createDataFrame([(1, 50.0, 8.0, dt.date(2025, 1, 1), dt.date(2025, 1, 1)),
                                  (2, 51.0, 9.0, dt.date(2025, 1, 2), dt.date(2025, 1, 2))],
                                 "site_id long, lat double, lon double, start_date date, end_date date")
    requests = weather_requests(plan, "archive", "https://weather.example/v1/archive")
    payloads = fetch_payloads(requests, FlakyTransport(), FetchPolicy(attempts=3, backoff_s=0.0),
                              parallelism=2, sleep=lambda s: None).cache()
    statuses = sorted((r["site_id"], r["status"]) for r in payloads.collect())
    assert statuses == [(1, 200), (1, 502), (2, 200), (2, 502)]
    rows = explode_weather(classify_weather_payloads(payloads), "archive")
    assert rows.count() == 48
    assert rows.where(F.col("gti").isNull()).count() == 48


def _xlsx(path, rows):
    """Write a minimal made-up workbook: rows of (row, col, text)."""
    strings = sorted({t for _, _, t in rows})
    index = {t: i for i, t in enumerate(strings)}
    letters = "ABCDEFGHIJ"
    sheet_rows = {}
    for r, c, t in rows:
        sheet_rows.setdefault(r, []).append(f'<c r="{letters[c]}{r + 1}" t="s"><v>{index[t]}</v></c>')
    data = "".join(f'<row r="{r + 1}">{"".join(cs)}</row>' for r, cs in sorted(sheet_rows.items()))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                    'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" '
                    'r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.'
                    'openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" '
                    'Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{data}</sheetData></worksheet>')


def test_read_workbooks_feeds_annual_shares(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    _xlsx(os.path.join(folder, "annual_shares_a.xlsx"),
          [(0, 0, "title"), (2, 0, "2016"), (2, 1, "40.1"), (2, 2, "n/a"), (3, 0, "2010"),
           (3, 1, "1"), (3, 2, "2")])
    cells = read_workbooks(spark, folder)
    got = sorted((r["row"], r["col"], r["value"]) for r in cells.collect())
    assert (2, 1, "40.1") in got and (0, 0, "title") in got and len(got) == 7
    shares = sorted((r["year"], r["category"], r["share"]) for r in build_annual_shares(cells).collect())
    assert shares == [(2016, "generation", None), (2016, "load", 40.1)]


class PriceTransport:
    """Made-up price service for the test: two quarter-hours per request."""

    def __call__(self, url):
        if "bzn=ZZ-9" in url:
            return 404, '{"detail":"Not Found"}'
        return 200, json.dumps({"unix_seconds": [1767225600, 1767226500], "price": [10.0, 20.0]})


def test_fetch_market_requests(spark, small):
    from gridcast.plans.market import build_hourly_prices, market_request_plan
    from gridcast.sources.fetch import market_requests
    from gridcast.sources.market_payloads import classify_market_payloads, resolve_areas
    from gridcast.sources.tables import read_table
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    plan = market_request_plan(spark, small, base_url="https://market.example/api",
                               end_date="2026-01-02", start_date="2026-01-01")
    requests = market_requests(plan.where(F.col("endpoint") == "price"))
    payloads = fetch_payloads(requests, PriceTransport(), FetchPolicy(attempts=1), sleep=lambda s: None)
    assert payloads.columns == read_table(spark, small, "market_payloads").columns
    classified = resolve_areas(classify_market_payloads(payloads),
                               read_table(spark, small, "market_areas"), "bidding_zone")
    hourly = build_hourly_prices(classified).collect()
    zones = plan.where(F.col("endpoint") == "price").count()
    assert len(hourly) == zones and all(r["price"] == 15.0 and r["n_values"] == 2 for r in hourly)


def test_scan_of_odd_cells_and_damaged_files(spark):
    """Made-up sheet: cells without references, rich text with phonetic hints, formulas, flags and empty text."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    path = os.path.join(tempfile.mkdtemp(prefix="workbooks-"), "odd.xlsx")
    _xlsx(path, [(0, 0, "unused")])
    with zipfile.ZipFile(path) as zf:
        parts = {name: zf.read(name) for name in zf.namelist()}
    parts["xl/worksheets/sheet1.xml"] = (
        f'<worksheet {ns}><sheetData><row><c t="b"><v>1</v></c><c t="inlineStr"><is><r><t>a </t></r><r><t>B</t></r>'
        '<rPh sb="0" eb="1"><t>hint</t></rPh></is></c></row><row r="3"><c r="C3"><f>1+1</f><v>2</v></c><c><v>45000</v></c>'
        '<c s="4"/><c><f>A1</f></c><c t="str"><f>A1</f><v></v></c></row></sheetData></worksheet>').encode()
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in parts.items():
            zf.writestr(name, data)
    with open(path, "rb") as file:
        good = file.read()
    files = spark.createDataFrame([("good", good), ("cut", good[:200]), ("none", None)], "workbook string, content binary")
    rows = scan_workbooks(files).collect()
    cells = sorted((r["row"], r["col"], r["value"]) for r in rows if r["kind"] == "cell")
    assert cells == [(0, 0, "1"), (0, 1, "a B"), (2, 2, "2"), (2, 3, "45000"), (2, 6, "")]
    assert sorted(r["workbook"] for r in rows if r["kind"] == "reject" and r["reason"]) == ["cut", "none"]
