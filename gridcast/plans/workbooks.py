"""Uploaded spreadsheets, stored as one cell table (workbook, sheet, row, col, value).

Reading a sheet is a pivot of its cells by row (or column); values are parsed
with built-in casts, so many workbooks are read in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numbers import parse_decimal
from gridcast.sources.tables import read_table

FIRST_SHARE_YEAR = 2015
# Column of each share category in an annual-share sheet.
SHARE_CATEGORIES = (("load", 1), ("generation", 2))


def file_name(path) -> F.Column:
    """Last path component of a workbook path."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def _first_sheet(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.where((F.col("sheet") == 0) & file_name(F.col("workbook")).startswith(prefix))


def build_annual_shares(cells: DataFrame) -> DataFrame:
    """Long rows (workbook, row, year, category, share) from annual-share sheets."""
    sheet = _first_sheet(cells, "annual_shares").where(
        (F.col("row") >= 2) & F.col("col").between(0, 2))
    present = F.when(F.col("value").rlike(r"\S"), F.col("value"))
    rows = (sheet.groupBy("workbook", "row")
            .agg(*[F.max(F.when(F.col("col") == c, present)).alias(f"c{c}") for c in (0, 1, 2)])
            .where(F.col("c0").isNotNull() & F.col("c1").isNotNull() & F.col("c2").isNotNull()))
    year = parse_decimal(F.col("c0"))
    rows = (rows.withColumn("_year", year)
            .where(F.col("_year").isNotNull() & (F.col("_year") == F.floor("_year"))
                   & (F.col("_year") >= FIRST_SHARE_YEAR)))
    shares = F.array(*[F.struct(F.lit(name).alias("category"),
                                parse_decimal(F.col(f"c{col}")).alias("share"))
                       for name, col in SHARE_CATEGORIES])
    return rows.select("workbook", "row", F.col("_year").cast("int").alias("year"),
                       F.inline(shares))


def annual_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Annual renewable shares of load and generation, from 2015 on."""
    return build_annual_shares(read_table(spark, folder, "workbook_cells"))


def build_generation_mix(cells: DataFrame) -> DataFrame:
    """One row per (workbook, col >= 1): source name (row 0) and energy in GWh (row 2)."""
    sheet = _first_sheet(cells, "generation_mix").where(
        (F.col("col") >= 1) & F.col("row").isin(0, 2))
    return (sheet.groupBy("workbook", "col")
            .agg(F.max(F.when(F.col("row") == 0, F.col("value"))).alias("source"),
                 F.max(F.when(F.col("row") == 2, F.col("value"))).alias("_gwh"))
            .select("workbook", "col", "source", parse_decimal(F.col("_gwh")).alias("gwh")))


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per source in GWh from uploaded generation workbooks."""
    return build_generation_mix(read_table(spark, folder, "workbook_cells"))
