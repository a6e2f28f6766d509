"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order. A copy of a document finishes
at the words its source has sent so far, divided by the source's target; the
mix takes copies by finish time until the word budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import WORD, read, text_of
from gridcast.session import materialize

#: Rows that share a range of the queue, within which they are ordered in one task.
RANGE_ROWS = 20_000

BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """(source, source_size, target): each source's words and how many the mix should take.

    Sources in code-point order, NULL last, have ``weights`` in turn and share
    all words. A target stops at ``most_repeats`` times the source's size; what
    is over goes to the other sources by weight. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_repeats
    by_room = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    # A source stops at its limit if its share of what the sources with less room leave is above it.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(by_room.rowsBetween(*BEFORE)), F.lit(0))
    rivals = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room.rowsBetween(*BEFORE)), F.lit(0.0))
    full = totals.withColumn("weight", weight).withColumn("full", limit * rivals <= left * F.col("weight"))
    free_words = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everything)
    free_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), limit.cast("double")).otherwise(free_words * F.col("weight") / free_weight)
    return full.select("source", "source_size", target.alias("target"))


def _range_of(key: Column, ranges: int) -> Column:
    """The part of the 64-bit key space, cut into ``ranges`` equal ones in order, that ``key`` lies in."""
    return F.floor((key / F.lit(2.0 ** 64) + 0.5) * ranges)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, sent, copies) for every row of ``docs``.

    ``size`` is the number of words, ``sent`` the words that the source has
    sent once the document's first copy is through, and ``copies`` how often the
    mix takes the document, 0 to ``most_repeats``. The order is a hash of the
    doc_id, so reruns agree. Texts without words are never taken.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                    F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size")))
    ranges = sizes.count() // RANGE_ROWS + 1
    queued = (sizes.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
                   .withColumn("part", _range_of(F.col("key"), ranges)))
    parts = queued.groupBy("source", "part").agg(F.sum("size").alias("words"))
    offsets = parts.select("source", "part", F.coalesce(
        F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(*BEFORE)), F.lit(0)).alias("before"))
    known = offsets.join(source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s"))).drop("s")
    known = known.select(F.col("source").alias("s"), F.col("part").alias("p"), "before", "source_size", "target")
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sent = materialize(
        queued.withColumn("sent", F.sum("size").over(within))
              .join(known, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .select("doc_id", "source", "size", "source_size", "target",
                      (F.col("sent") + F.col("before")).alias("sent")))
    cut = _cut(sent, ranges, most_repeats)
    taken = sum(((_finish(F.lit(i)) < cut) & (F.col("size") > 0)).cast("int") for i in range(most_repeats))
    return sent.withColumn("copies", F.coalesce(taken, F.lit(0)))


def _finish(repeat: Column) -> Column:
    """Finish time of a document's copy number ``repeat``, from 0; every source meets its target at 1."""
    return F.try_divide(F.col("sent") + repeat * F.col("source_size"), F.col("target"))


def _cut(sent: DataFrame, ranges: int, most_repeats: int) -> float:
    """The first finish time at which the copies so far exceed the budget, the words of all documents."""
    copies = (sent.where("size > 0")
                  .select("size", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("repeat"),
                          "sent", "source_size", "target")
                  .select("size", _finish(F.col("repeat")).alias("finish"))
                  .withColumn("part", F.floor(F.col("finish") * ranges)))
    budget = sent.agg(F.sum("size")).first()[0] or 0
    parts = copies.groupBy("part").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("part"))
    last = parts.select("part", "words", upto.alias("upto")).where(F.col("upto") > budget).orderBy("part").first()
    if last is None:
        return float("inf")
    running = F.sum("size").over(Window.orderBy("finish")) + (last["upto"] - last["words"])
    return (copies.where(F.col("part") == last["part"]).select("finish", running.alias("running"))
                  .where(F.col("running") > budget).agg(F.min("finish")).first()[0])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeats included, range-sorted by finish time.

    Rows that share a doc_id count as one document for the number of copies.
    """
    plan = (mix(docs, **options).where("copies > 0")
            .groupBy(F.col("doc_id").alias("_id"))
            .agg(F.max(F.struct("copies", "sent", "source_size", "target")).alias("_mix")))
    finish = (F.col("_mix.sent") + F.col("_repeat") * F.col("_mix.source_size")) / F.col("_mix.target")
    return (docs.join(plan, docs["doc_id"].cast("long").eqNullSafe(plan["_id"]))
                .withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.col("_mix.copies") - 1)))
                .orderBy(finish, "_id").select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when the corpus is mixed to the source weights."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
