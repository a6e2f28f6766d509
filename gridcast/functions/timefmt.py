"""Time parsing, calendar parts and local-time helpers (all Column -> Column).

Stored times are UTC and the session clock is UTC, so ``hour``, ``month`` and
``date_trunc`` below read UTC parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"
HOUR_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm"


def parse_hour_text(text: Column) -> Column:
    """ISO text like ``2025-12-30T00:00`` read as a UTC time; bad text gives NULL."""
    return F.try_to_timestamp(text, F.lit(HOUR_TEXT_FORMAT))


def hour_start(ts: Column) -> Column:
    """The UTC hour an instant falls in."""
    return F.date_trunc("hour", ts)


def day_name(ts: Column) -> Column:
    """English day name (Monday ... Sunday) of the UTC date."""
    return F.date_format(ts, "EEEE")


def iso_weekday(ts: Column) -> Column:
    """ISO day of week, 1 = Monday ... 7 = Sunday."""
    return F.weekday(ts) + 1


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday (UTC), else 0."""
    return (F.weekday(ts) >= 5).cast("int")


def week_end(day: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week of ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def local_wall_clock(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of a UTC instant in ``zone`` as a timestamp without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def utc_offset_hours(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Whole-hour offset of ``zone`` from UTC at instant ``ts``."""
    local = local_wall_clock(ts, zone)
    return ((F.unix_micros(local.cast("timestamp")) - F.unix_micros(ts)) / 3_600_000_000).cast("int")


def from_wall_clock(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC instant of a wall-clock time in ``zone``.

    A time skipped by the spring-forward gap moves to the end of the gap (the
    first wall-clock time that exists); a time that occurs twice in the autumn
    overlap is ambiguous and gives NULL.
    """
    ntz = local.cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz).cast("timestamp")
    one_hour = F.expr("INTERVAL 1 HOUR")
    ambiguous = ((local_wall_clock(utc - one_hour, zone) == ntz)
                 | (local_wall_clock(utc + one_hour, zone) == ntz))
    skipped = local_wall_clock(utc, zone) != ntz
    return (F.when(ambiguous, F.lit(None).cast("timestamp"))
            .when(skipped, F.date_trunc("hour", utc))
            .otherwise(utc))
