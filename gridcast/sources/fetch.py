"""Fetch raw payloads from the weather and market services into a payload table.

Fetching is split from decoding: a request table (one row per site and date
range, or per market area) is fetched on executors with ``mapInPandas``, and
every attempt, failed or not, becomes one stored payload row. Decoding then
reads only stored payloads, so task retries and lineage recomputation never
call the services again. The number of partitions of the request table caps
the number of concurrent connections.

The transport is injectable: any picklable callable ``(url) -> (status, body)``
(``status`` None when no response came). :class:`HttpTransport` uses the
standard library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.schemas import MARKET_PAYLOADS, WEATHER_PAYLOADS

# Hourly variables requested per weather endpoint, and the panel tilt in degrees.
WEATHER_VARIABLES = {
    "archive": "temperature_2m,wind_speed_100m,sunshine_duration,global_tilted_irradiance",
    "forecast": ("temperature_2m,wind_speed_80m,wind_speed_120m,sunshine_duration,"
                 "global_tilted_irradiance"),
}
PANEL_TILT_DEG = 35

# Requests whose answers a task holds at a time before it hands them on.
REQUESTS_HELD = 64


@dataclass(frozen=True)
class FetchPolicy:
    """Tries per request, exponential backoff between tries (``backoff_s`` x
    2^(try-1)), and a pause after each answered request to respect rate limits."""
    attempts: int = 5
    backoff_s: float = 0.5
    pause_s: float = 0.0


class HttpTransport:
    """GET with the standard library; non-2xx answers are returned, not raised."""

    def __init__(self, timeout_s: float = 60.0):
        self.timeout_s = timeout_s

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def weather_requests(plan: DataFrame, endpoint: str, base_url: str) -> DataFrame:
    """Request rows for a weather endpoint from a plan with site_id, lat, lon,
    start_date and end_date (for example :func:`gridcast.plans.audits.backfill_plan`)."""
    if endpoint not in WEATHER_VARIABLES:
        raise ValueError(f"endpoint must be 'archive' or 'forecast', got {endpoint!r}")
    url = F.format_string(
        f"{base_url}?latitude=%s&longitude=%s&start_date=%s&end_date=%s&hourly="
        f"{WEATHER_VARIABLES[endpoint]}&tilt={PANEL_TILT_DEG}",
        F.col("lat").cast("string"), F.col("lon").cast("string"),
        F.date_format("start_date", "yyyy-MM-dd"), F.date_format("end_date", "yyyy-MM-dd"))
    return plan.select("site_id", F.lit(endpoint).alias("endpoint"),
                       F.col("lat").alias("requested_lat"), F.col("lon").alias("requested_lon"),
                       "start_date", "end_date", url.alias("url"))


def attempt_id(url: str, requested_at: str, attempt: int) -> int:
    """Stable 63-bit id of one attempt."""
    digest = hashlib.blake2b(f"{url}|{requested_at}|{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & 0x7FFF_FFFF_FFFF_FFFF


def market_requests(plan: DataFrame) -> DataFrame:
    """Request rows from a market request plan (area_code, endpoint, start_date,
    end_date, url), in the shape :func:`fetch_payloads` stores as market payloads."""
    return plan.select(F.col("area_code").alias("area"), "endpoint", "start_date", "end_date", "url")


def _fetch_partition(batches: Iterator[pd.DataFrame], transport, policy: FetchPolicy,
                     clock, sleep, columns: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for req in batch.to_dict("records"):
            started = clock().isoformat()
            for attempt in range(1, policy.attempts + 1):
                status, body = transport(req["url"])
                row = {k: v for k, v in req.items() if k in columns}
                row.update({"fetch_id": attempt_id(req["url"], started, attempt),
                            "fetched_at": clock(), "status": status, "body": body})
                out.append(row)
                if status == 200:
                    break
                if attempt < policy.attempts:
                    sleep(policy.backoff_s * 2 ** (attempt - 1))
            if policy.pause_s:
                sleep(policy.pause_s)
        yield pd.DataFrame(out, columns=columns)


def fetch_payloads(requests: DataFrame, transport: Callable[[str], tuple[int | None, str | None]],
                   policy: FetchPolicy = FetchPolicy(), parallelism: int | None = None,
                   clock: Callable[[], dt.datetime] | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One payload row per attempt for every request row.

    Weather requests (with ``site_id``) give rows of the weather payload
    schema, market requests (with ``area``) rows of the market payload schema.
    Write the result to storage right away and decode from there: a task retry
    would otherwise fetch again.
    """
    from gridcast.session import ship_package
    ship_package(requests.sparkSession)
    schema = WEATHER_PAYLOADS if "site_id" in requests.columns else MARKET_PAYLOADS
    columns = schema.fieldNames()
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(
        lambda it: _fetch_partition(it, transport, policy, clock, sleep, columns), schema)


def pacer(per_second: float, clock: Callable[[], float] = time.monotonic,
          sleep: Callable[[float], None] = time.sleep) -> Callable[[], None]:
    """A function that returns at most ``per_second`` times a second, waiting where it must."""
    free_at = clock()

    def wait() -> None:
        nonlocal free_at
        now = clock()
        if free_at > now:
            sleep(free_at - now)
        free_at = max(free_at, now) + 1 / per_second

    return wait


def fetch_outcomes(requests: DataFrame, ask: Callable[[dict, int], tuple[int | None, str | None]], keys: list[str],
                   attempts: int = 3, backoff_s: float = 0.5, per_second: float = 10.0, connections: int = 8) -> DataFrame:
    """One row per request: its ``keys``, how many ``tries`` it took, the last ``status`` and the ``body`` of a success.

    ``ask(request, attempt)`` gives a status and a body, or None for both when
    no response came; it is repeated until the status is 200. A request that
    never succeeds keeps its row, with a NULL body. The requests are dealt
    to ``connections`` tasks that share ``per_second`` evenly, so all sites together stay
    within it. Write the result right away, as a task that is run again asks again.
    """
    from gridcast.session import ship_package
    ship_package(requests.sparkSession)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wait = pacer(per_second / connections)
        for batch in (b.slice(at, REQUESTS_HELD) for b in batches for at in range(0, b.num_rows, REQUESTS_HELD)):
            found = []
            for request in batch.to_pylist():
                for attempt in range(1, attempts + 1):
                    wait()
                    status, body = ask(request, attempt)
                    if status == 200:
                        break
                    if backoff_s and attempt < attempts:
                        time.sleep(backoff_s * 2 ** (attempt - 1))
                found.append((attempt, status, body if status == 200 else None))
            tries, statuses, bodies = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in keys], pa.array(tries, pa.int32()), pa.array(statuses, pa.int32()),
                 pa.array(bodies, pa.string())], [*keys, "tries", "status", "body"])

    types = dict(requests.dtypes)
    schema = ", ".join(f"`{k}` {types[k]}" for k in keys) + ", tries int, status int, body string"
    return requests.repartition(connections).mapInArrow(fetch, schema)
