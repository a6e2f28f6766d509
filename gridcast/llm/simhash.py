"""SimHash fingerprints and near-duplicate groups within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.tables import read
from gridcast.session import materialize

#: Shingles whose bits are counted at a time, which bounds memory on very long texts.
COUNTED_AT_ONCE = 65_536

#: Fingerprints of one block that are compared in one task; larger blocks are split into pairs of parts.
PART_ROWS = 4_096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bitwise majority of the 64-bit hashes of all word shingles, as a signed long."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; texts without words have fingerprint 0."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    mark = F.pandas_udf(run, "long")
    return docs.select(F.col("doc_id").cast("long"), mark(F.col("text").cast("string")).alias("fingerprint"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks that each keep ``blocks - max_bits`` of the blocks; close pairs agree under at least one."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``max_bits`` connect: at most one fewer than the rows.

    Each row seeds a search through the rows not reached yet, so every row is
    compared once with those still open. Bits are counted on unsigned numbers:
    of negative ones numpy counts those of the absolute value.
    """
    links, open_ = [], prints.view(np.uint64)
    while len(open_):
        frontier, open_ = [open_[0]], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            near = np.bitwise_count(open_ ^ at) <= max_bits
            if near.any():
                found = open_[near]
                links += [(int(at.view(np.int64)), x) for x in found.view(np.int64).tolist()]
                frontier += list(found)
                open_ = open_[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    A block of two is settled from its least and greatest member. Larger
    blocks are cut into parts of bounded size, and every pair of parts is
    searched in its own task, so that no pair is missed and none is listed
    that others already connect.
    """
    keys = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
        for i, m in enumerate(block_masks(max_bits, blocks))])).alias("k")).select("fingerprint", "k.*")
    sizes = materialize(keys.groupBy("mask", "block")
                        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
                        .where("n > 1"))
    pairs = sizes.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)

    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    large = (keys.join(sizes.where("n > 2").select("mask", "block", parts.alias("parts")), ["mask", "block"])
                 .withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select("mask", "block", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"),
                         "fingerprint"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        links = _spanning_links(rows["fingerprint"].to_numpy(), max_bits)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = large.groupBy("mask", "block", "lo", "hi").applyInPandas(search, "a long, b long")
    return pairs.union(found).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that links reach, the row's own
    included. NULL and empty texts share fingerprint 0 and are linked like any
    other. Repeated rows stay repeated; a NULL doc_id never names a component
    unless its whole group has none.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    heads = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    links = near_links(heads, max_bits)
    reach = connected_components(links)
    named = heads.join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "head", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("head").alias("component_id"))
    return marked.join(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without those near a document of smaller doc_id, with all columns.

    Rows without a doc_id cannot be named as copies and stay; rows that repeat
    a doc_id and its text share one fate.
    """
    copies = (near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(copies, docs["doc_id"].cast("long") == copies["_copy"], "left_anti")
