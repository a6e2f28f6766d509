"""Decode raw market API responses: 15-minute zone prices and generation by type.

Area codes arrive as typed by the requester (case and blanks vary, a few are
unknown). They are resolved against the known-area table, which is small and
fixed (one row per market area), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.sources.schemas import GENERATION_BODY, PRICE_BODY
from gridcast.sources.tables import keep_rows


def trimmed(text: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def resolve_areas(payloads: DataFrame, areas: DataFrame, kind: str | None) -> DataFrame:
    """Add ``area_code`` (the known code equal to the trimmed text, ignoring case)
    and drop payloads whose area is unknown or of another ``kind``."""
    known = areas.select(F.col("area_code").alias("_code"), F.col("kind").alias("_kind"))
    if kind is not None:
        known = known.where(F.col("_kind") == kind)
    known = known.select("_code", F.lower("_code").alias("_key"))
    return (payloads.withColumn("_key", F.lower(trimmed(F.col("area"))))
            .join(F.broadcast(known), "_key", "inner")
            .withColumnRenamed("_code", "area_code")
            .drop("_key"))


def _object_check(body: Column, epochs: Column) -> Column:
    """True when ``body`` is a JSON object; parsed a second time only when the
    declared time array did not parse."""
    return F.when(epochs.isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False)))


def classify_market_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``price_body``/``power_body`` and ``reason`` (NULL when decodable).

    Reasons, first that applies: ``no_response``, ``http_error``, ``bad_json``,
    ``length_mismatch`` (a required array missing or not as long as
    ``unix_seconds``; for generation, every production type's data array).
    """
    is_price = F.col("endpoint") == "price"
    is_power = F.col("endpoint") == "public_power"
    ok = F.col("status") == 200
    price_body = F.when(ok & is_price, F.from_json("body", PRICE_BODY))
    power_body = F.when(ok & is_power, F.from_json("body", GENERATION_BODY))
    epochs = F.coalesce(F.col("price_body.unix_seconds"), F.col("power_body.unix_seconds"))
    n = F.size(epochs)
    price_ok = (F.col("price_body.unix_seconds").isNotNull()
                & F.col("price_body.price").isNotNull()
                & (F.size("price_body.price") == n))
    types = F.col("power_body.production_types")
    power_ok = (F.col("power_body.unix_seconds").isNotNull() & types.isNotNull()
                & F.forall(types, lambda t: t["data"].isNotNull() & (F.size(t["data"]) == n)))
    consistent = F.coalesce(F.when(is_price, price_ok).when(is_power, power_ok), F.lit(False))
    return (payloads
            .withColumn("price_body", price_body)
            .withColumn("power_body", power_body)
            .withColumn("reason",
                        F.when(F.col("status").isNull(), F.lit("no_response"))
                        .when(~ok, F.lit("http_error"))
                        .when(~_object_check(F.col("body"), epochs), F.lit("bad_json"))
                        .when(~consistent, F.lit("length_mismatch"))))


def market_rejects(classified: DataFrame) -> DataFrame:
    return (keep_rows(classified, F.col("reason").isNotNull())
            .select("fetch_id", "endpoint", "status", "fetched_at", "reason")
            .dropDuplicates(["fetch_id"]))


def price_points(classified: DataFrame) -> DataFrame:
    """One row per decodable price position: fetch_id, fetched_at, area_code,
    instant (UTC), price (NULL elements kept)."""
    rows = (keep_rows(classified.where(F.col("endpoint") == "price"), F.col("reason").isNull())
            .select("fetch_id", "fetched_at", "area_code",
                    F.inline(F.arrays_zip(F.col("price_body.unix_seconds").alias("epoch"),
                                          F.col("price_body.price").alias("price")))))
    return rows.select("fetch_id", "fetched_at", "area_code",
                       F.timestamp_seconds("epoch").alias("instant"),
                       F.when(~F.isnan("price"), F.col("price")).alias("price"))


def generation_points(classified: DataFrame) -> DataFrame:
    """One row per decodable generation value: fetch_id, fetched_at, area_code,
    production_type, instant (UTC), value."""
    types = (keep_rows(classified.where(F.col("endpoint") == "public_power"),
                       F.col("reason").isNull())
             .select("fetch_id", "fetched_at", "area_code",
                     F.col("power_body.unix_seconds").alias("epochs"),
                     F.explode("power_body.production_types").alias("pt")))
    rows = types.select("fetch_id", "fetched_at", "area_code",
                        F.col("pt.name").alias("production_type"),
                        F.inline(F.arrays_zip(F.col("epochs").alias("epoch"),
                                              F.col("pt.data").alias("value"))))
    return rows.select("fetch_id", "fetched_at", "area_code", "production_type",
                       F.timestamp_seconds("epoch").alias("instant"),
                       F.when(~F.isnan("value"), F.col("value")).alias("value"))
