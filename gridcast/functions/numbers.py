"""Number parsing and display formatting (Column -> Column)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_decimal(text: Column) -> Column:
    """Text as a number with '.' as decimal separator, surrounding blanks ignored;
    anything else gives NULL."""
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(bare.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), bare.try_cast("double"))


def german_money(value: Column) -> Column:
    """``1234.5`` -> ``1.234,50 €``: two decimals rounded half away from zero,
    '.' between thousands groups, ',' before the decimals, leading '-' when
    negative; NULL stays NULL."""
    cents = F.round(F.abs(value).cast("decimal(38,10)"), 2)
    english = F.format_number(cents, 2)  # 1,234.50
    swapped = F.translate(english, ",.", ".,")
    sign = F.when((value < 0) & (cents > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(value.isNotNull(), F.concat(sign, swapped, F.lit(" €")))
