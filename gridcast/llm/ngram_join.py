"""Similarity join of documents on their word shingles, as a blocked sparse matrix product.

The incidence matrix has a row per distinct shingle set and a column per
shingle. Its product with its own transpose holds every overlap count, of which
only those that reach the least Jaccard similarity matter. Two steps keep the
rest from being computed:

* The columns are dealt into a few more segments than two linked rows can
  differ in, so linked rows are equal in at least one whole segment. Rows that are equal nowhere are never compared.
  A segment holds about ten shingles of a row, so texts that only share common phrases seldom meet, in a corpus of any size.
* What is left falls into small blocks of rows, and only inside a block are
  overlaps counted over all columns.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridcast.llm.components import connected_components
from gridcast.llm.tables import read
from gridcast.llm.wordhash import MIX, shingle_set, word_hashes
from gridcast.session import materialize

#: Two sets link when they share at least this percentage of their union.
LEAST_PERCENT = 90

#: Segments with fewer shingles of a row than this tell little about it, and are left out where others suffice.
FEW_SHINGLES = 3

#: Sets that are equal in a segment and are paired one by one, by size. Where more are equal, they go to one block
#: instead, so that pairs grow no faster than sets.
PAIRED_ROWS = 4

#: Rows of the matrix in blocks that may be broadcast, at some fifty bytes each; beyond, they are joined by shuffling.
BROADCAST_ROWS = 1_000_000

#: Sets and shingles that one task multiplies; larger blocks are cut into parts, and every two parts meet in a task.
PART_ROWS, PART_SHINGLES = 2_048, 1 << 20


def _size_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and digest."""
    for batch in batches:
        found = [shingle_set(words) for words in word_hashes(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in found], pa.int64()),
             pa.array([xxh3_128_digest(s.tobytes()) for s in found], pa.binary())], names=["doc_id", "n", "mark"])


@functools.cache
def divisions(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(least size, segments, spare ones) of each division that a set of ``size`` takes part in.

    A division is for the links of sets in its range of sizes, with each other and with smaller sets.
    Two linked sets are equal in more of its segments than are spare. Where only equal sets link, none is needed.
    """
    found, least = [], 1
    while 100 * size >= percent * least:
        above = least * 4 // 3 + 1
        differ = 2 * (above - 1) * (100 - percent) // (100 + percent)
        if size < above and differ:
            spare = 1 + differ // 16
            found.append((least, differ + 1 + spare, spare))
        least = above
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments of a set, at least one of which any linked set has too."""
    found = [np.empty(0, np.uint64)]
    for least, segments, spare in divisions(len(shingles), percent):
        # Sorted shingles lie in the order of their segments.
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        sums = np.zeros(segments, np.uint64)
        sums[segment[starts]] = np.add.reduceat(shingles ^ (shingles >> np.uint64(29)), starts)
        hashes = (sums * MIX[0] + np.arange(segments, dtype=np.uint64)) * MIX[1] + np.uint64(least)
        telling = np.bincount(segment.astype(np.int64), minlength=segments) >= FEW_SHINGLES
        # Linked sets are equal in more segments than are left out here, of which one is then telling.
        found.append(hashes[telling] if segments - np.count_nonzero(telling) <= spare else hashes)
    return np.concatenate(found)


def links(percent: int, overlap: Column, a_size: Column, b_size: Column) -> Column:
    """overlap >= percent % of the union, in whole numbers."""
    return (100 + percent) * overlap >= percent * (a_size + b_size)


def possible_pairs(hashed: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of rows whose components hold every linked pair.

    ``hashed`` has (row, n, signatures). Rows pair up where they share a signature and are of like size.
    """
    alike = Window.partitionBy("signature")
    used = materialize(hashed.select("row", "n", F.explode("signatures").alias("signature"))
                             .select("*", F.count("*").over(alike).alias("rows"), F.min("row").over(alike).alias("first"))
                             .where("rows > 1"))
    full = used.where((F.col("rows") > PAIRED_ROWS) & (F.col("row") != F.col("first"))).select(
        F.col("first").alias("a"), F.col("row").alias("b"))
    sparse = used.where(F.col("rows") <= PAIRED_ROWS)
    a, b = (sparse.select("signature", F.col("row").alias(side), F.col("n").alias(f"{side}_n")) for side in "ab")
    like_size = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return a.join(b, "signature").where(like_size & (F.col("a") < F.col("b"))).select("a", "b").union(full).distinct()


def multiply(rows: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all linked pairs of the block connect, at most one fewer than its rows.

    One row after the other is multiplied with all rows not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    columns, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    own = [codes[s:s + n] for s, n in zip(starts, sizes)]
    vector = np.zeros(len(columns), np.int32)
    found, frontier = [], []
    open_ = np.arange(len(rows))
    while len(open_):
        at = frontier.pop() if frontier else open_[0]
        if at == open_[0]:
            open_, codes = open_[1:], codes[sizes[at]:]
            if not len(open_):
                break
        vector[own[at]] = 1
        overlap = np.add.reduceat(vector[codes], np.concatenate(([0], np.cumsum(sizes[open_])[:-1])))
        vector[own[at]] = 0
        linked = (100 + percent) * overlap >= percent * (sizes[at] + sizes[open_])
        if linked.any():
            found += [(int(rows[at]), int(rows[other])) for other in open_[linked]]
            frontier += open_[linked].tolist()
            codes = codes[np.repeat(~linked, sizes[open_])]
            open_ = open_[~linked]
    return found


def placed_rows(blocks: DataFrame) -> DataFrame:
    """``blocks`` (row, block, n, ...) with the parts ``lo`` and ``hi`` of the block that meet in a task."""
    parts = F.greatest(F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("n") / PART_SHINGLES)).cast("int")
    return (blocks.join(blocks.groupBy("block").agg(parts.alias("parts")), "block")
                  .withColumn("own", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")})
                  .drop("parts", "own", "other"))


def linked_rows(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links over all columns, for ``sets`` (row, block, lo, hi, shingles)."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("row")
        found = multiply(group["row"].to_numpy(), [s.view(np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sets.groupBy("block", "lo", "hi").applyInPandas(run, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when their sets of three-word shingles share at least
    ``percent`` % of their union; component_id is the smallest doc_id that
    links reach, the row's own included. NULL texts and texts without words have an empty set
    and link with nothing, not even each other. Repeated rows stay repeated. A
    NULL doc_id names a component only if all its rows have none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = materialize(docs.mapInArrow(_size_up, "doc_id long, n long, mark binary"))
    # Equal sets are one row of the matrix.
    rows = materialize(marks.where("n > 0").groupBy("mark", "n").agg(F.min("doc_id").alias("head"))
                            .withColumn("row", F.monotonically_increasing_id()))

    def sets(part: DataFrame, made, wanted: DataFrame) -> DataFrame:
        """``wanted`` rows with what is ``made`` of their sets, each from the document that names it."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_id, words in zip(batch.column(0), word_hashes(batch.column(1))):
                    found = shingle_set(words)
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([doc_id.as_py()], pa.int64()), pa.array([xxh3_128_digest(found.tobytes())], pa.binary()),
                             pa.array([made(found).view(np.int64)], pa.list_(pa.int64()))],
                            names=["doc_id", "digest", "shingles"])

        found = part.mapInArrow(run, "doc_id long, digest binary, shingles array<long>")
        return found.join(wanted, (F.col("digest") == F.col("mark")) & F.col("doc_id").eqNullSafe(F.col("head")))

    hashed = sets(docs, lambda s: signatures(s, percent), rows).select("row", "n", F.col("shingles").alias("signatures"))
    blocks = connected_components(possible_pairs(hashed, percent)).toDF("row", "block")
    placed = materialize(placed_rows(materialize(blocks.join(rows, "row"))))
    heads = placed.select(F.col("head").alias("_head")).distinct()
    if placed.count() <= BROADCAST_ROWS:
        placed, heads = F.broadcast(placed), F.broadcast(heads)
    texts = docs.join(heads, docs["doc_id"].eqNullSafe(heads["_head"]), "left_semi")
    reach = connected_components(linked_rows(sets(texts, lambda s: s, placed).select("row", "block", "lo", "hi", "shingles"), percent))
    reach = reach.toDF("row", "component")

    named = rows.join(reach, "row", "left").withColumn("component", F.coalesce("component", "row"))
    ids = named.groupBy("component").agg(F.min("head").alias("component_id"))
    known = named.join(ids, "component").select("mark", "component_id")
    return marks.join(known, "mark", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near-equal texts of every document."""
    return similar_documents(read(spark, folder, "documents"))
