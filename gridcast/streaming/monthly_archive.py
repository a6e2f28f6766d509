"""A site archive kept by month, in versions that share the months they have in common.

``data`` holds one folder per merge, with the months it wrote. ``versions``
lists, per version, the folder that holds each month. A merge writes only the
months in which a row changes, then lists them beside the untouched months of the version before. Until that
list is written, readers see the old version, so a merge that stops halfway
leaves nothing behind but unused files. One merge runs at a time.

Sorted months take a few bytes a row on disk and many times that in memory, so
Spark would take them for small enough to broadcast. Their joins name a merge join instead.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.dedup import keep_latest
from gridcast.session import materialize
from gridcast.sources.schemas import WEATHER_ARCHIVE, WEATHER_MEASURES
from gridcast.sources.tables import _exists, with_nan_as_null

COLUMNS = [f.name for f in WEATHER_ARCHIVE.fields]
MONTH = "trunc(to_date(ts), 'month')"
VERSIONS = "version long, day date, month date, path string"


class MonthlyArchive:
    """The archive in folder ``root``, which the first merge creates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> DataFrame:
        """(version, day, month, path): the folder of every month in every version. ``day`` names what was merged."""
        if not _exists(self.spark, f"{self.root}/versions"):
            return self.spark.createDataFrame([], VERSIONS)
        return self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")

    def months(self, day: dt.date | None = None, before: bool = False) -> dict[dt.date, str]:
        """Folder per month of the newest version, of the newest one up to ``day``, or of the one ``before`` it."""
        versions = self.versions()
        if day is not None:
            earlier = F.col("day") < F.lit(day) if before else F.col("day") <= F.lit(day)
            versions = versions.where(F.col("day").isNull() | earlier)
        newest = versions.agg(F.max("version").alias("version"))
        return {r["month"]: r["path"] for r in versions.join(newest, "version").where("month is not null").collect()}

    def merged_days(self) -> set[dt.date]:
        return {r["day"] for r in self.versions().select("day").distinct().collect()}

    def read(self, day: dt.date | None = None, months: set[dt.date] | None = None) -> DataFrame:
        """One row per site and hour: of the newest version or that of ``day``, of all ``months`` or some."""
        paths = [path for month, path in self.months(day).items() if months is None or month in months]
        return self._scan(paths)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], WEATHER_ARCHIVE)
        return self.spark.read.schema(WEATHER_ARCHIVE).parquet(*paths)

    def merge(self, rows: DataFrame, day: dt.date | None = None) -> list[dt.date]:
        """Merge archive ``rows`` and return the months written.

        Per site and hour the latest api_call_ts wins, then the highest
        batch_id; a row is replaced whole. Rows that are merged already change nothing.
        """
        known = self.months()
        newest = materialize(keep_latest(with_nan_as_null(rows.select(*COLUMNS)), ["site_id", "ts"],
                                         ["api_call_ts", "batch_id"]).withColumn("month", F.expr(MONTH)))
        touched = {r["month"] for r in newest.select("month").distinct().collect()} & known.keys()
        before = self._scan([known[m] for m in sorted(touched)]).select(
            "site_id", "ts", F.struct("api_call_ts", "batch_id").alias("_fetch")).hint("merge")
        won = newest if not touched else materialize(
            newest.join(before, ["site_id", "ts"], "left")
                  .where(F.col("_fetch").isNull() | (F.struct("api_call_ts", "batch_id") > F.col("_fetch"))))
        written = sorted(r["month"] for r in won.select("month").distinct().collect())
        if written:
            kept = self._scan([known[m] for m in written if m in known]).join(
                won.hint("merge"), ["site_id", "ts"], "left_anti")
            folder = f"{self.root}/data/{uuid.uuid4().hex}"
            # A month spreads over as many tasks as it has sites.
            (kept.withColumn("month", F.expr(MONTH)).unionByName(won.select(*COLUMNS, "month"))
                 .repartition("month", "site_id").sortWithinPartitions("month", "site_id", "ts")
                 .write.partitionBy("month").parquet(folder))
            known |= {m: f"{folder}/month={m.isoformat()}" for m in written}
        if written or day not in self.merged_days():
            version = (self.versions().agg(F.max("version")).first()[0] or 0) + 1
            listed = [(version, day, m, path) for m, path in sorted(known.items())] or [(version, day, None, None)]
            self.spark.createDataFrame(listed, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return written

    def changes(self, day: dt.date) -> DataFrame:
        """(site_id, ts, added, revised): site hours that are new since before ``day``, or whose measures differ.

        Only months that were written since then are read.
        """
        old, new = self.months(day, before=True), self.months(day)
        written = sorted(m for m in new if new[m] != old.get(m))
        was = self._scan([old[m] for m in written if m in old]).select("site_id", "ts", F.struct(*WEATHER_MEASURES).alias("_was")).hint("merge")
        both = self._scan([new[m] for m in written]).join(was, ["site_id", "ts"], "left")
        now = F.struct(*WEATHER_MEASURES)
        return both.where(~F.col("_was").eqNullSafe(now)).select(
            "site_id", "ts", F.col("_was").isNull().alias("added"), F.col("_was").isNotNull().alias("revised"))
