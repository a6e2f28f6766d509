"""As-of join: give each row of a series the latest version that was valid at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, versions: DataFrame, keys: Sequence[str], valid_from: str) -> DataFrame:
    """``rows`` with the columns of the latest of ``versions`` whose ``valid_from`` is at or before ``ts``.

    Rows before a key's first version are left out. Both sides are sorted
    together once per key, so nothing is compared pair by pair. Of versions with equal times any one is taken.
    """
    version = F.struct(*[c for c in versions.columns if c not in keys])
    marks = versions.select(*keys, F.col(valid_from).alias("_at"), version.alias("_version"))
    both = rows.withColumn("_at", F.col("ts")).withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # At equal times the version comes first and is valid for the row.
    so_far = (Window.partitionBy(*keys).orderBy("_at", F.col("_row").isNotNull())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
                .where(F.col("_row") & F.col("_version").isNotNull()).select(*rows.columns, "_version.*"))
