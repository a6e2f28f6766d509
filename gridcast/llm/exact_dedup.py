"""Exact duplicates by content, merged in stages so that no group of copies lands in one task.

Copies are first merged within each input task (the map side of the first
aggregation), then per digest and salt, then the few salt winners per digest.
Every stage groups by the content itself beside its digest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import SPACE, read, text_of

#: Tasks over which the copies of one text are spread before they are merged for good.
SALTS = 16

#: A rank is the number of code points times ID_PLACES plus a place for the doc_id: LAST_ID - doc_id, or 0 without one.
LAST_ID, ID_PLACES = Decimal(2 ** 63), Decimal(2 ** 65)


def content() -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(text_of(), f"{SPACE}+", "")


def rank() -> Column:
    """Higher for more code points, then for the smaller doc_id. One number, unlike a struct, can be
    merged by hashing, without sorting whole texts."""
    place = F.coalesce(F.lit(LAST_ID) - F.col("doc_id").cast("long"), F.lit(0))
    return (F.char_length(text_of()) * F.lit(ID_PLACES) + place).cast("decimal(38,0)")


def ranked_id(best: str) -> Column:
    """The doc_id in a rank."""
    place = F.col(best) % F.lit(ID_PLACES)
    return F.when(place > 0, (F.lit(LAST_ID) - place).cast("long"))


def keepers(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size): one row per distinct content.

    The row with the most code points in its original text is kept, of equals
    the one with the smallest doc_id.
    """
    salted = (docs.select(content().alias("content"), rank().alias("best"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
                  .select(F.sha2("content", 256).alias("text_sha256"), "*")
                  .groupBy("text_sha256", "salt", "content")
                  .agg(F.max("best").alias("best"), F.count("*").alias("n")))
    return (salted.groupBy("text_sha256", "content")
                  .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
                  .select("text_sha256", ranked_id("best").alias("keep_id"), "group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Rows that repeat a doc_id together with its text all carry the same
    verdict. A NULL doc_id loses every tie; ``kept`` is never NULL.
    """
    marked = docs.select(F.col("doc_id").cast("long"), F.sha2(content(), 256).alias("text_sha256"))
    return marked.join(keepers(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per distinct content, with all its columns."""
    digest, keep = "_text_sha256", "_keep_id"
    best = keepers(docs).select(F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep))
    marked = docs.withColumn(digest, F.sha2(content(), 256))
    same = marked[digest].eqNullSafe(best[digest]) & marked["doc_id"].cast("long").eqNullSafe(best[keep])
    return marked.join(best, same, "left_semi").dropDuplicates([digest]).drop(digest)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document of the corpus, dropped ones included."""
    return exact_duplicates(read(spark, folder, "documents"))
