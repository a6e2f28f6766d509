"""Audits of hourly series: repeated keys, gaps and runs of missing hours.

Gaps are found with ``lag`` over each series' sorted distinct hours, so only
the gaps themselves are expanded; a full hourly calendar is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_S = 3600


def span_report(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Per series: first and last hour, expected hours (both ends included),
    distinct hours present and missing hours."""
    return (df.groupBy(*keys)
            .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 F.countDistinct(ts).alias("present_hours"))
            .withColumn("expected_hours",
                        (F.floor((F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / HOUR_S)
                         + 1).cast("long"))
            .withColumn("missing_hours", F.col("expected_hours") - F.col("present_hours")))


def missing_runs(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Each maximal run of consecutive missing hours per series:
    gap_start, gap_end (both missing) and n_hours."""
    hours = df.select(*keys, ts).distinct()
    w = Window.partitionBy(*keys).orderBy(ts)
    prev = F.lag(ts).over(w)
    step = F.unix_seconds(F.col(ts)) - F.unix_seconds(prev)
    gaps = hours.withColumn("_prev", prev).withColumn("_step", step).where(F.col("_step") > HOUR_S)
    one_hour = F.expr("INTERVAL 1 HOUR")
    return gaps.select(*keys, (F.col("_prev") + one_hour).alias("gap_start"),
                       (F.col(ts) - one_hour).alias("gap_end"),
                       (F.col("_step") / HOUR_S - 1).cast("long").alias("n_hours"))


def duplicate_counts(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Per series: rows, distinct hours, rows a one-row-per-hour dedup removes,
    and rows that are exact copies of another row."""
    # One pass: collapse exact copies (a shuffle on the whole row), then count
    # rows, distinct rows and distinct hours per series from that.
    columns = df.columns
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct(ts).alias("n_keys"))
    return (counts
            .select(*keys, "n_rows", "n_keys",
                    (F.col("n_rows") - F.col("n_keys")).alias("n_removed"),
                    (F.col("n_rows") - F.col("_distinct")).alias("n_copies")))


def input_audit(rows: DataFrame, name: str, key: str) -> DataFrame:
    """One row: stored rows, (key, hour) pairs stored more than once, the rows that keeping one of each
    removes, and hours missing inside the series."""
    hours = rows.groupBy(key, "ts").agg(F.count("*").alias("copies"))
    repeated = hours.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("n_rows"),
                         F.count(F.when(F.col("copies") > 1, True)).alias("repeated_keys"),
                         F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("removed_rows"))
    missing = span_report(rows, [key]).agg(F.coalesce(F.sum("missing_hours"), F.lit(0)).alias("missing_hours"))
    name = F.lit(name).alias("input_name")
    return repeated.select(name, "*").join(missing.select(name, "*"), "input_name")
