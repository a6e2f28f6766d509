"""Resampling onto a regular calendar, keeping empty periods as missing.

Periods without values are found in one pass: each aggregated period looks at
the next one of its series (``lead``) and emits itself followed by the
missing periods in between. No calendar is joined back to the aggregate, so
the input (for example decoded payloads) is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timefmt import week_end
from gridcast.operators.dedup import keep_latest


def latest_values(points: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per (keys, instant): the non-null ``value`` of the latest fetched_at, then
    highest fetch_id. Instants with only NULL values are dropped."""
    return keep_latest(points.where(F.col(value).isNotNull()), [*keys, "instant"],
                       ["fetched_at", "fetch_id"])


def fill_gaps(df: DataFrame, keys: Sequence[str], period: str, value: str, count: str,
              following) -> DataFrame:
    """Add the missing periods between consecutive periods of each series.

    ``following(this, next)`` returns the array of periods strictly between
    two consecutive periods (NULL or empty when they are adjacent). Added
    periods get a NULL ``value`` and a ``count`` of 0. The window is
    partitioned by the series keys and holds one row per period.
    """
    w = Window.partitionBy(*(list(keys) or [F.lit(0)])).orderBy(period)
    period_type = df.schema[period].dataType.simpleString()
    count_type = df.schema[count].dataType.simpleString()
    here = F.array(F.struct(F.col(period).alias(period), F.col(value).cast("double").alias(value),
                            F.col(count).alias(count)))
    between = F.coalesce(following(F.col(period), F.col("_next")),
                         F.array().cast(f"array<{period_type}>"))
    missing = F.transform(between, lambda p: F.struct(
        p.alias(period), F.lit(None).cast("double").alias(value),
        F.lit(0).cast(count_type).alias(count)))
    return (df.withColumn("_next", F.lead(period).over(w))
            .select(*keys, F.inline(F.concat(here, missing))))


def _between_hours(this, nxt):
    one = F.expr("INTERVAL 1 HOUR")
    return F.when(nxt > this + one, F.sequence(this + one, nxt - one, one))


def hourly_mean(points: DataFrame, keys: Sequence[str], value: str, out: str,
                count: str = "n_values") -> DataFrame:
    """Mean of sub-hourly values per (keys, UTC hour), for every hour from a
    series' first to its last hour with a value.

    Empty hours carry a NULL mean and a count of 0.
    """
    per_hour = (points.groupBy(*keys, F.date_trunc("hour", "instant").alias("ts"))
                .agg(F.avg(value).alias(out), F.count(value).cast("int").alias(count)))
    return fill_gaps(per_hour, keys, "ts", out, count, _between_hours)


def period_end(freq: str, ts) -> object:
    """Last UTC date of the period of ``ts`` for freq day, week, month or year."""
    day = F.to_date(ts)
    if freq == "day":
        return day
    if freq == "week":
        return week_end(day)
    if freq == "month":
        return F.last_day(day)
    if freq == "year":
        return F.make_date(F.year(day), F.lit(12), F.lit(31))
    raise ValueError(f"unknown frequency {freq!r}; use day, week, month or year")


def _between_periods(freq: str):
    """Periods strictly between two period ends of ``freq``."""
    def between(this, nxt):
        if freq in ("day", "week"):
            step = 1 if freq == "day" else 7
            return F.when(F.date_diff(nxt, this) > step,
                          F.sequence(F.date_add(this, step), F.date_sub(nxt, step),
                                     F.expr(f"INTERVAL {step} DAYS")))
        months = 1 if freq == "month" else 12
        start = F.add_months(F.trunc(this, "month"), months)
        stop = F.add_months(F.trunc(nxt, "month"), -months)
        ends = F.transform(F.sequence(start, stop, F.expr(f"INTERVAL {months} MONTHS")),
                           lambda d: F.last_day(d))
        return F.when(F.months_between(nxt, this) > months + 0.5, ends)
    return between


def resample_mean(hourly: DataFrame, keys: Sequence[str], value: str,
                  freqs: Sequence[str] = ("day", "week", "month", "year")) -> DataFrame:
    """Mean of ``value`` per (keys, freq, period_end) with empty periods kept.

    ``hourly`` holds non-null values only. ``n_hours`` counts the values of the
    period; a period without values has a NULL mean and count 0. All
    frequencies come from one aggregation pass over the input.
    """
    periods = F.array(*[F.struct(F.lit(f).alias("freq"), period_end(f, F.col("ts")).alias("period_end"))
                        for f in freqs])
    agg = (hourly.select(*keys, value, F.inline(periods))
           .groupBy(*keys, "freq", "period_end")
           .agg(F.avg(value).alias(value), F.count(value).alias("n_hours")))

    def between(this, nxt):
        chosen = None
        for freq in freqs:
            branch = _between_periods(freq)(this, nxt)
            chosen = (F.when(F.col("freq") == freq, branch) if chosen is None
                      else chosen.when(F.col("freq") == freq, branch))
        return chosen

    return (fill_gaps(agg, [*keys, "freq"], "period_end", value, "n_hours", between)
            .select(*keys, "freq", "period_end", value, "n_hours"))
