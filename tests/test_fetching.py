"""Requests with retries, answered by made-up recorded responses."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from gridcast.plans.fetching import REQUEST, recorded_answers, replay, site_requests
from gridcast.sources.fetch import fetch_outcomes, pacer

DAY = dt.date(2026, 1, 2)


def payload(fetch_id: int, site: int, minute: int, status: int | None, body: str | None) -> tuple:
    return fetch_id, site, "archive", dt.datetime(2026, 1, 2, 3, minute), status, body


def outcomes(spark, rows: list[tuple], max_tries: int = 3) -> dict:
    payloads = spark.createDataFrame(rows, "fetch_id long, site_id long, endpoint string, fetched_at timestamp, status int, body string")
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site_id long")
    requests = site_requests(sites, payloads).join(recorded_answers(payloads, max_tries), REQUEST, "left")
    got = fetch_outcomes(requests, replay, REQUEST, max_tries, 0.0, 1_000.0, connections=2).collect()
    assert len(got) == 6 and {r["run_date"] for r in got} == {DAY}
    return {r["site_id"]: (r["tries"], r["status"], r["body"]) for r in got if r["endpoint"] == "archive"}


def test_requests_are_repeated_until_a_success(spark):
    limited, answered = payload(10, 1, 1, 429, "slow down"), payload(11, 1, 2, 200, '{"ä": 1}')
    rows = [answered, limited, limited, payload(12, 1, 3, 200, "later"), payload(20, 2, 1, 502, "bad gateway")]
    assert outcomes(spark, rows) == {1: (2, 200, '{"ä": 1}'), 2: (3, None, None), 3: (3, None, None)}
    assert outcomes(spark, rows, max_tries=1) == {1: (1, 429, None), 2: (1, 502, None), 3: (1, None, None)}


def test_pacer_spreads_calls_evenly():
    now, waited = [0.0], []

    def sleep(seconds: float) -> None:
        waited.append(seconds)
        now[0] += seconds

    wait = pacer(4.0, lambda: now[0], sleep)
    for _ in range(5):
        wait()
    assert waited == [0.25] * 4 and now[0] == 1.0
    now[0] = 10.0
    wait()
    assert len(waited) == 4


def test_answers_are_handed_on_in_small_batches(spark):
    class Requests:
        """Stands in for a table of requests and gives back the function that a task runs."""
        sparkSession, dtypes = spark, [("site_id", "bigint")]

        def repartition(self, connections):
            return self

        def mapInArrow(self, fetch, schema):
            return fetch

    fetch = fetch_outcomes(Requests(), lambda request, attempt: (200, "made up"), ["site_id"], per_second=1e9)
    batches = list(fetch(iter([pa.RecordBatch.from_pydict({"site_id": list(range(1_000))})])))
    assert [i for b in batches for i in b.column(0).to_pylist()] == list(range(1_000))
    assert max(b.num_rows for b in batches) <= 64
