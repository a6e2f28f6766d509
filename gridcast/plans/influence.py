"""How much each site moves the national series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.rollup import attach_weights
from gridcast.plans.weather import archive_snapshot
from gridcast.sources.tables import read_table


def build_site_influence(snapshot: DataFrame, sites: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per site: in how many hours it reports, and how far the national sun and wind would move without it.

    A region's term is its weight times its sites' mean, so leaving a site out needs only the
    region's sum and count of that hour. The influence is the root mean square over the site's hours.
    """
    rows = snapshot.drop("region").join(sites.select("site_id", "region"), "site_id").select("site_id", "region", "ts", "gti", "wind_speed")
    measures = {"gti": "sun", "wind_speed": "wind"}
    totals = rows.groupBy("region", "ts").agg(F.count("*").alias("n_sites"), *[
        f(m).alias(f"{name}_{m}") for m in measures for name, f in (("sum", F.sum), ("n", F.count))])

    def shift(measure: str, weight: str):
        total, n, own = F.col(f"sum_{measure}"), F.col(f"n_{measure}"), F.col(measure)
        rest = F.when(n > 1, (total - own) / (n - 1)).otherwise(0.0)
        return F.when(own.isNull(), 0.0).otherwise(F.col(weight) * (total / n - rest))

    moved = rows.join(attach_weights(totals, weights), ["region", "ts"]).groupBy("site_id").agg(
        F.count("*").alias("n_hours"), F.count_if(F.col("n_sites") == 1).alias("sole_hours"),
        *[F.sqrt(F.avg(F.pow(shift(m, f"{name}_weight"), F.lit(2)))).alias(f"{name}_influence") for m, name in measures.items()])
    return sites.select("site_id", "region").join(moved, "site_id", "left").select(
        "site_id", "region", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_hours", "sole_hours")],
        "sun_influence", "wind_influence")


def site_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites the national sun and wind series depend on most."""
    return build_site_influence(archive_snapshot(spark, folder), read_table(spark, folder, "weather_sites"),
                                read_table(spark, folder, "region_weights"))
