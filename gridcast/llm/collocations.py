"""Mining phrases whose words belong together, by counting adjacent pairs level by level.

A phrase of n + 1 words is a pair of neighbouring phrases of n words that
overlap in all but their outer words. So one counter of neighbouring pairs, run
over words, then over the frequent pairs it found, and so on, counts phrases of every
length, and only frequent parts are ever paired.

Within a task, the most frequent ids are ranked and their pairs counted in one dense tile that
is addressed directly; all other pairs are kept as sorted coordinates with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import read
from gridcast.llm.wordhash import MIX, slices
from gridcast.session import materialize

#: Marks that end a piece of text. No phrase reaches across them.
PIECE_END = r"[.,;:!?\x0A-\x0D]"

#: Ranks along each side of the dense tile.
TILE = 2_048

#: Frequent ids that tasks are told, at eight bytes each. Of a longer list they get the most frequent ones,
#: and count the pairs of all others as well instead of leaving out those of rare ids.
TOLD_IDS = 4_000_000

#: Sparse pairs that a task holds before it hands their counts on.
HELD_PAIRS = 4_000_000


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit ids of pairs of ids; 0 stands for no phrase."""
    return np.where((left != 0) & (right != 0), (left * MIX[0] ^ left >> np.uint64(29)) + right * MIX[1] | np.uint64(1), 0)


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[pa.DictionaryArray, pa.Array, np.ndarray, np.ndarray]]:
    """For a batch of (lang, text): its words, its languages, and the language and piece of every word."""
    langs = batch.column(0)
    at = 0
    for texts in slices(batch.column(1)):
        pieces = pc.split_pattern_regex(pc.ascii_lower(texts), PIECE_END)
        lists = pc.ascii_split_whitespace(pieces.flatten())
        rows = pc.list_parent_indices(pieces).to_numpy(zero_copy_only=False)
        words, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        real = pc.not_equal(words, "")
        parents = parents[real.to_numpy(zero_copy_only=False)]
        part = langs.slice(at, len(texts)).dictionary_encode()
        codes = part.indices.to_numpy(zero_copy_only=False)
        yield words.filter(real).dictionary_encode(), part.dictionary, codes[rows[parents]], parents
        at += len(texts)


def word_ids(words: pa.Array, langs: pa.Array, word: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """Ids of words in their languages, never 0."""
    by_word, by_lang = (pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False) if len(known)
                        else np.empty(0, np.uint64) for known in (words, langs))
    return pair_ids(by_lang[lang] | np.uint64(1), by_word[word] | np.uint64(1) << np.uint64(63))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, langs, lang, _ in words_of(batch):
            if not len(words):
                continue
            size = len(words.dictionary)
            keys, counts = np.unique(lang * np.int64(size) + words.indices.to_numpy(), return_counts=True)
            word, lang = keys % size, keys // size
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(lang)), words.dictionary.take(pa.array(word)),
                 pa.array(word_ids(words.dictionary, langs, word, lang).view(np.int64)), pa.array(counts)],
                names=["lang", "word", "id", "n"])


class PairCounts:
    """Counts of pairs of ids: a dense tile for the ``top`` ids, sorted coordinates for the rest."""

    def __init__(self, top: np.ndarray) -> None:
        self.by_id = np.argsort(top)
        self.top = top
        self.tile = np.zeros(len(top) ** 2, np.int64)
        self.sparse: list[tuple[np.ndarray, ...]] = []
        self.held = self.waits = 0
        self.waiting: list[np.ndarray] = []

    def fill(self) -> None:
        """Count the waiting cells of the tile."""
        if self.waiting:
            self.tile += np.bincount(np.concatenate(self.waiting), minlength=len(self.tile))
        self.waiting, self.waits = [], 0

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Places of ``ids`` in the top list, -1 if not there."""
        if not len(self.top):
            return np.full(len(ids), -1)
        at = self.by_id[np.minimum(np.searchsorted(self.top, ids, sorter=self.by_id), len(self.top) - 1)]
        return np.where(self.top[at] == ids, at, -1)

    def add(self, ids: np.ndarray) -> None:
        """Count all neighbours in ``ids``, where 0 belongs to no pair."""
        left, right = ids[:-1], ids[1:]
        both = (left != 0) & (right != 0)
        rank = self.ranks(ids)
        dense = both & (rank[:-1] >= 0) & (rank[1:] >= 0)
        self.waiting.append(rank[:-1][dense] * len(self.top) + rank[1:][dense])
        self.waits += len(self.waiting[-1])
        if self.waits > len(self.tile):
            self.fill()
        rest = both & ~dense
        self._hold(left[rest], right[rest], np.ones(int(rest.sum()), np.int64))

    def _hold(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> None:
        keys = pair_ids(left, right)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
        if len(keys):
            self.sparse.append((left[order[first]], right[order[first]], np.add.reduceat(counts[order], first)))
            self.held += len(first)

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sparse counts in one list, each pair once."""
        parts, self.sparse, self.held = self.sparse, [], 0
        if parts:
            self._hold(*[np.concatenate(c) for c in zip(*parts)])
        return self.sparse[0] if parts else (self.top[:0], self.top[:0], self.tile[:0])

    def dense(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.fill()
        used = np.flatnonzero(self.tile)
        return self.top[used // len(self.top)], self.top[used % len(self.top)], self.tile[used]


def _pairs(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    left, right, n = found
    for at in range(0, len(n), 1 << 18):
        part = slice(at, at + (1 << 18))
        yield pa.RecordBatch.from_arrays([pa.array(left[part].view(np.int64)), pa.array(right[part].view(np.int64)),
                                          pa.array(n[part])], names=["left", "right", "n"])


def count_pairs(docs: DataFrame, told: list[tuple[Broadcast, bool]]) -> DataFrame:
    """(left, right, n): how often phrases of ``len(told)`` words follow each other, one word on.

    ``told`` has, per phrase length, the frequent ids by falling frequency, and whether these are all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(np.sort(ids.value), whole) for ids, whole in told]
        counts = PairCounts(told[-1][0].value[:TILE])
        for batch in batches:
            for words, langs, lang, piece in words_of(batch):
                if not len(words):
                    continue
                ids = word_ids(words.dictionary, langs, words.indices.to_numpy(), lang)
                # A 0 after the last word of every piece keeps neighbours apart.
                ids = np.insert(ids, np.flatnonzero(piece[1:] != piece[:-1]) + 1, 0)
                for level, (frequent, whole) in enumerate(known):
                    if level:
                        ids = pair_ids(ids[:-1], ids[1:])
                    if whole:
                        at = np.minimum(np.searchsorted(frequent, ids), max(0, len(frequent) - 1))
                        ids = np.where(frequent[at] == ids, ids, 0) if len(frequent) else ids * np.uint64(0)
                counts.add(ids)
                if counts.held > HELD_PAIRS:
                    found = counts.merged()
                    if counts.held > HELD_PAIRS // 2:
                        yield from _pairs(found)
                        counts.sparse, counts.held = [], 0
        yield from _pairs(counts.merged())
        yield from _pairs(counts.dense())

    return docs.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("a"))


def _tell(phrases: DataFrame) -> tuple[Broadcast, bool]:
    """The most frequent ids of ``phrases`` for all tasks, at most TOLD_IDS, and whether these are all."""
    rows = phrases.count()
    listed = phrases.select("id", "a") if rows <= TOLD_IDS else phrases.select("id", "a").orderBy(F.desc("a"), "id").limit(TOLD_IDS)
    ids = listed.toArrow().sort_by([("a", "descending"), ("id", "ascending")])["id"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(ids), rows <= TOLD_IDS


def _joined(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases from pairs of shorter ones, with the counts of their beginnings and ends by number of words."""
    mark = F.pandas_udf(lambda a, b: pd.Series(
        pair_ids(a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64)).view(np.int64)), "long")
    left = parts.select(F.col("id").alias("left"), "lang", F.col("words").alias("before"),
                        F.concat("heads", F.array("a")).alias("heads"))
    right = parts.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"),
                         F.concat(F.array("a"), F.col("tails")).alias("tails"))
    return pairs.join(left, "left").join(right, "right").select(
        mark("left", "right").alias("id"), "lang", "a", F.concat("before", F.array("last")).alias("words"),
        "heads", "tails", "left", "right")


def weakest_cut() -> Column:
    """(score, k, l, r) of the cut with the lowest score; of equals, the one after the fewest words."""
    return F.expr("""array_min(transform(sequence(1, size(heads)), k -> struct(
        (cast(a as decimal(20, 0)) * 2000000) div (cast(heads[k - 1] as decimal(20, 0)) + tails[k - 1]) as score,
        k, heads[k - 1] as l, tails[k - 1] as r)))""")


def phrases(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2_000, covered: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that binds it least, ``n`` all words of the
    language. The score is 2,000,000 a / (l + r), rounded down. Phrases found fewer than ``least`` times are left out, as are
    those of which a longer phrase covers ``covered`` % of the occurrences. A
    NULL language counts as ``und``, a NULL text as empty, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = materialize(docs.mapInArrow(_count_words, "lang string, word string, id long, n long")
                            .groupBy("lang", "word", "id").agg(F.sum("n").alias("a"))
                            .groupBy("lang", F.when(F.col("a") >= least, F.col("word")).alias("word"),
                                     F.when(F.col("a") >= least, F.col("id")).alias("id")).agg(F.sum("a").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<long>")
    level = words.where("id is not null").select("id", "lang", "a", F.array("word").alias("words"), none.alias("heads"), none.alias("tails"))
    told, levels = [], []
    for _ in range(longest - 1):
        told.append(_tell(level))
        level = materialize(_joined(count_pairs(docs, told).where(F.col("a") >= least), level))
        levels.append(level)

    kept = []
    for level, longer in zip(levels, levels[1:] + [None]):
        if longer is not None:
            cover = (longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("of"))
                           .groupBy("id").agg(F.max("of").alias("of")))
            level = level.join(cover, "id", "left").where(F.coalesce(100 * F.col("of") < covered * F.col("a"), F.lit(True)))
        kept.append(level.select("lang", "id", "a", F.concat_ws(" ", "words").alias("phrase"), weakest_cut().alias("cut")))
    found = kept[0]
    for more in kept[1:]:
        found = found.union(more)
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # The best of 256 parts of each language first, so that no task sorts all phrases of one.
    part = Window.partitionBy("lang", F.pmod("id", F.lit(256))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n",
                                            F.col("cut.score").cast("long"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases(read(spark, folder, "documents"))
