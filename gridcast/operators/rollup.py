"""Sites -> regions -> one national series.

Aggregate before weighting (region means first), then weight each region by
its yearly share and sum. Weighted sums are not renormalised when a region is
missing, and an all-missing sum is 0. The region step collapses the site axis,
so everything after it is small (regions x hours); Spark's partial
aggregation combines map-side before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.scalars import attach_one_row

# Measures averaged per region and hour.
REGION_MEASURES = ("temperature", "wind_speed", "sunshine_s", "gti")


def attach_region(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Replace the readings' region by the configured site's region (NULL if unknown).

    The site table grows with the number of sites, so the join strategy is left
    to Spark's size statistics and adaptive execution rather than forced.
    """
    return (readings.drop("region")
            .join(sites.select("site_id", "region"), "site_id", "left"))


def region_hourly_means(readings: DataFrame, measures: Sequence[str] = REGION_MEASURES,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, region, ts): mean of the non-null site values of each measure
    and the number of sites with a row that hour (input holds one row per
    site and hour)."""
    return (readings.groupBy(*keys, "region", "ts")
            .agg(*[F.avg(m).alias(m) for m in measures],
                 F.count(F.lit(1)).alias("n_sites")))


def attach_weights(region_rows: DataFrame, weights: DataFrame, missing_year: str = "zero") -> DataFrame:
    """Add ``sun_weight`` and ``wind_weight`` by (UTC year of ts, region).

    A missing (year, region) row or a NULL weight gives 0. With
    ``missing_year="latest"``, a year without any row takes the weights of the
    latest earlier year that has some. The weight table is one row per year and region, so it is
    broadcast.
    """
    if missing_year not in ("zero", "latest"):
        raise ValueError(f"missing_year must be 'zero' or 'latest', not {missing_year!r}")
    w = weights.select("year", "region", "sun_weight", "wind_weight")
    rows = region_rows.withColumn("year", F.year("ts"))
    if missing_year == "latest":
        known = F.array_max(F.filter("known_years", lambda y: y <= F.col("year")))
        rows = (attach_one_row(rows, weights.agg(F.collect_set("year").alias("known_years")))
                .withColumn("year", F.coalesce(known, "year")).drop("known_years"))
    return (rows
            .join(F.broadcast(w), ["year", "region"], "left")
            .drop("year")
            .withColumn("sun_weight", F.coalesce("sun_weight", F.lit(0.0)))
            .withColumn("wind_weight", F.coalesce("wind_weight", F.lit(0.0))))


def weighted_features(region_rows: DataFrame, wind_column: str = "wind_speed") -> DataFrame:
    """sunshine x sun weight, gti x sun weight, wind x wind weight (NULL stays NULL)."""
    return region_rows.withColumns({
        "sunshine_weighted": F.col("sunshine_s") * F.col("sun_weight"),
        "gti_weighted": F.col("gti") * F.col("sun_weight"),
        "wind_weighted": F.col(wind_column) * F.col("wind_weight"),
    })


def national_rollup(region_rows: DataFrame, mean_columns: Sequence[str],
                    keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, ts): plain columns are means of region means; weights and
    weighted columns are sums (NULL terms skipped, empty sum 0)."""
    sums = ("sun_weight", "wind_weight", "sunshine_weighted", "gti_weighted", "wind_weighted")
    return (region_rows.groupBy(*keys, "ts")
            .agg(*[F.avg(c).alias(c) for c in mean_columns],
                 *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums]))
