"""How far each weather refresh moves the forecast for the hours still ahead, as a stream with state.

Per site the state holds the last value of every measure for each hour ahead,
so it never exceeds the forecast horizon. Hours that have passed are dropped,
and a site that stops reporting is forgotten once its last hour has passed.
Sites share groups, since a call to Python costs more than the hours of a site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridcast.sources.schemas import WEATHER_MEASURES, WEATHER_PAYLOADS
from gridcast.sources.tables import keep_rows
from gridcast.sources.weather_payloads import classify_weather_payloads, explode_weather, hub_height_wind
from gridcast.streaming.logs import arriving_files

#: Old and new value of each measure, both NULL where a measure has no pair. Times are in microseconds.
PAIRS = "site_id long, ts long, fetched_at long, " + ", ".join(
    f"{m}_{when} double" for m in WEATHER_MEASURES for when in ("before", "after"))

#: Both hold the bytes of an array: SEEN and HELD, each in order of site.
STATE = "seen binary, held binary"

#: The newest payload of a site.
SEEN = np.dtype([("site_id", "i8"), ("fetched_at", "i8"), ("fetch_id", "i8")])

#: The last value of each measure for an hour ahead (NaN: none).
HELD = np.dtype([("site_id", "i8"), ("ts", "i8"), ("values", "f8", len(WEATHER_MEASURES))])

ORDER = ["fetched_at", "fetch_id", "pos"]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True at each row that differs from the one before it in any of the columns."""
    return np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))[:len(columns[0])]


def _unseen(rows: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rows of payloads that are newer than the newest seen of their site, each stored copy once."""
    rows = rows[_changes(rows["site_id"], rows["fetch_id"], rows["pos"])]
    if not len(seen):
        return rows
    last = seen[np.minimum(np.searchsorted(seen["site_id"], rows["site_id"]), len(seen) - 1)]
    newer = (rows["fetched_at"] > last["fetched_at"]) | (
        (rows["fetched_at"] == last["fetched_at"]) & (rows["fetch_id"] > last["fetch_id"]))
    return rows[newer | (rows["site_id"] != last["site_id"])]


def revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pair each new value of some sites with the one before it, and remember the last ones."""
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(list(batches))
    rows = np.empty(len(new), [*SEEN.descr, ("pos", "i8"), *HELD.descr[1:]])
    for c in ("site_id", "fetch_id", "pos", "ts"):
        rows[c] = new[c]
    rows["fetched_at"] = new["fetched_at"].to_numpy("datetime64[us]").astype("i8")
    rows["values"] = new[list(WEATHER_MEASURES)].to_numpy("f8")
    rows = rows[np.lexsort([rows[c] for c in ("pos", "fetch_id", "fetched_at", "site_id")])]
    seen, held = (np.frombuffer(b, t) for b, t in zip(state.get, (SEEN, HELD))) if state.exists else (np.empty(0, SEEN), np.empty(0, HELD))
    # Payloads arrive in order, so one that is not newer was counted before.
    rows = _unseen(rows, seen)
    if not len(rows):
        return

    # In each hour of a site, the value held comes first, then the new ones in their order.
    site, ts, values = (np.concatenate([held[c], rows[c]]) for c in HELD.names)
    fetched = np.append(np.zeros(len(held), "i8"), rows["fetched_at"])
    by_hour = np.lexsort((ts, site))
    site, ts, values, fetched = site[by_hour], ts[by_hour], values[by_hour], fetched[by_hour]
    starts = _changes(site, ts)
    slot = np.cumsum(starts) - 1
    before = np.full(values.shape, np.nan)
    held = np.empty(starts.sum(), HELD)
    held["site_id"], held["ts"], held["values"] = site[starts], ts[starts], np.nan
    for m in range(len(WEATHER_MEASURES)):
        given = np.flatnonzero(~np.isnan(values[:, m]))
        first = _changes(slot[given])
        before[given[~first], m] = values[given[np.flatnonzero(~first) - 1], m]
        last = given[np.append(first[1:], True)[:len(given)]]
        held["values"][slot[last], m] = values[last, m]

    paired = ~np.isnan(before)
    some = paired.any(axis=1)
    columns = {"site_id": site[some], "ts": ts[some], "fetched_at": fetched[some]}
    for m, name in enumerate(WEATHER_MEASURES):
        columns |= {f"{name}_before": before[some, m], f"{name}_after": np.where(paired, values, np.nan)[some, m]}
    yield pd.DataFrame(columns)

    newest = rows[np.append(_changes(rows["site_id"])[1:], True)][list(SEEN.names)].astype(SEEN)
    seen = np.concatenate([seen[~np.isin(seen["site_id"], newest["site_id"])], newest])
    seen = seen[np.argsort(seen["site_id"])]
    # Spark drops payloads up to the watermark from the next batch on.
    passed = state.getCurrentWatermarkMs() * 1000
    since = seen["fetched_at"][np.searchsorted(seen["site_id"], held["site_id"])]
    held = held[(held["ts"] >= np.maximum(since, passed)) & ~np.isnan(held["values"]).all(axis=1)]
    seen = seen[(seen["fetched_at"] > passed) | np.isin(seen["site_id"], held["site_id"])]
    state.update((seen.tobytes(), held.tobytes()))
    last_hour = max(int(ts.max()), int(newest["fetched_at"].max()))
    state.setTimeoutTimestamp(max(last_hour // 1000, state.getCurrentWatermarkMs() + 1))


def stream_forecast_revisions(spark: SparkSession, landing: str, pairs_path: str, rejects_path: str, checkpoint: str,
                              max_files: int | None = 1, groups: int = 256) -> None:
    """Process all payload files that have arrived in ``landing`` since the last call.

    Pairs of an old and a new forecast value go to ``pairs_path``, rejected
    payloads to ``rejects_path``. Both are written exactly once, however often the stream
    stops. ``max_files`` files make a batch, or with None all that have arrived.
    Batches must arrive in order of fetched_at; files within one needn't.
    Sites are dealt into ``groups`` that share their state, always as many for one ``checkpoint``.
    """
    payloads = arriving_files(spark, WEATHER_PAYLOADS, landing, max_files).where("endpoint = 'forecast'")
    classified = classify_weather_payloads(payloads)
    rows = explode_weather(classified, "forecast").withColumn(
        "wind_speed", hub_height_wind(F.col("wind_speed_80m"), F.col("wind_speed_120m")))
    ahead = keep_rows(rows.select("site_id", "ts", *ORDER, *WEATHER_MEASURES), F.col("ts") >= F.col("fetched_at"))
    grouped = ahead.withColumns({"ts": F.unix_micros("ts"), "site_group": F.pmod(F.xxhash64("site_id"), F.lit(groups))})
    pairs = (grouped.withWatermark("fetched_at", "0 seconds").groupBy("site_group")
                  .applyInPandasWithState(revise, PAIRS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
                  .withColumns({c: F.timestamp_micros(c) for c in ("ts", "fetched_at")}))
    rejects = keep_rows(classified, F.col("reason").isNotNull()).select("fetch_id", "endpoint", "status", "fetched_at", "reason")
    for table, path, name in ((pairs, pairs_path, "pairs"), (rejects, rejects_path, "rejects")):
        query = (table.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
                      .trigger(availableNow=True).start())
        query.awaitTermination()


def forecast_revisions(pairs: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean old and new value and the largest change per region, measure, hour and refresh day."""
    def summary(m: str) -> Column:
        old, new = F.col(f"{m}_before"), F.col(f"{m}_after")
        return F.struct(F.lit(m).alias("measure"), F.count(old).alias("n_pairs"), F.avg(old).alias("before"),
                        F.avg(new).alias("after"), F.max(F.abs(new - old)).alias("max_change"))

    return (pairs.join(sites.select("site_id", "region"), "site_id")
                 .groupBy("region", "ts", F.to_date("fetched_at").alias("refresh_date"))
                 .agg(F.array(*map(summary, WEATHER_MEASURES)).alias("measures"))
                 .select("region", "ts", "refresh_date", F.inline("measures")).where("n_pairs > 0")
                 .select("region", "measure", "ts", "refresh_date", "n_pairs", "before", "after", "max_change"))
