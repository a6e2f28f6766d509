"""Flatten nested site and weight mappings into dimension tables.

Sites and yearly weights often arrive as nested mappings
(``region -> [[lat, lon], ...]``, ``year -> region -> share``). These helpers
turn such mappings, loaded as one-row DataFrames with map columns, into the
flat ``weather_sites`` and ``region_weights`` shapes with ``explode`` and
``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sites_from_mapping(mapping: DataFrame, column: str = "sites", first_id: int = 1) -> DataFrame:
    """``map<region, array<array<double>>>`` -> (site_id, region, lat, lon).

    Site ids number the sites by region name, then position in its list.
    """
    from pyspark.sql import Window
    rows = (mapping.select(F.explode(column).alias("region", "coords"))
            .select("region", F.posexplode("coords").alias("pos", "coord"))
            .select("region", "pos", F.col("coord")[0].alias("lat"), F.col("coord")[1].alias("lon")))
    order = Window.partitionBy(F.lit(0)).orderBy("region", "pos")
    return rows.select((F.row_number().over(order) + first_id - 1).cast("long").alias("site_id"),
                       "region", "lat", "lon")


def weights_from_mappings(sun: DataFrame, wind: DataFrame, column: str = "weights") -> DataFrame:
    """Two ``map<year, map<region, share>>`` columns -> (year, region, sun_weight, wind_weight).

    A region present for only one kind gets NULL for the other (offshore has
    no sun weight).
    """
    def flat(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.explode(column).alias("year", "shares"))
                .select(F.col("year").cast("int").alias("year"),
                        F.explode("shares").alias("region", name)))
    return flat(sun, "sun_weight").join(flat(wind, "wind_weight"), ["year", "region"], "full")
