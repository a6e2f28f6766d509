"""Similarity join, phrase mining and hard negatives against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridcast.llm import hard_negatives as mining
from gridcast.llm import ngram_join
from gridcast.llm.collocations import PairCounts, phrases
from gridcast.llm.hard_negatives import hard_negatives
from gridcast.llm.ngram_join import similar_documents

VECTORS = "vec_id long, embedding array<double>, label int, score long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def joined(rows, percent):
    """(doc_id, set size, least doc_id reachable) of (doc_id, text) rows, by comparing all pairs."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(sets, group) if h == g), key=lambda d: (d is None, d)) for g in set(group)}
    return Counter((d, len(s), least[g]) for (d, s), g in zip(sets, group))


@pytest.fixture(scope="module")
def versions():
    """Texts in up to forty versions, each with a few words changed; made up for the test."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(300)]
    shared = rng.choices(words, k=60)
    rows = []
    for size in (4, 9, 30, 80, 200):
        base = rng.choices(words, k=size)
        for _ in range(40):
            text = list(base)
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 25))):
                text[at] = rng.choice(words)
            rows.append(" ".join(text))
    rows += [" ".join(shared + rng.choices(words, k=8)) for _ in range(40)]
    return list(enumerate(rows))


@pytest.mark.parametrize("limits", [(64, 2048, 1 << 20), (3, 7, 500)])
def test_similar_documents(spark, versions, monkeypatch, limits):
    """Full columns and large blocks give the same links as small ones."""
    for name, value in zip(("PAIRED_ROWS", "PART_ROWS", "PART_SHINGLES"), limits):
        monkeypatch.setattr(ngram_join, name, value)
    found = similar_documents(spark.createDataFrame(versions, "doc_id long, text string").repartition(6))
    expected = joined(versions, 90)
    assert len({component for _, _, component in expected}) < len(versions) - 50
    assert Counter(map(tuple, found.collect())) == expected


def test_texts_of_common_phrases_share_no_block(spark, monkeypatch):
    """Each run of three words is in some seventy of these made-up texts, but no two texts are alike."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=60))) for i in range(600)]
    compared, placed_rows = [], ngram_join.placed_rows
    monkeypatch.setattr(ngram_join, "placed_rows", lambda blocks: compared.append(blocks.count()) or placed_rows(blocks))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == joined(rows, 90)
    assert compared[0] < 60


def test_similar_documents_of_odd_rows(docs, rows, no_docs):
    assert Counter(map(tuple, similar_documents(docs).collect())) == joined([r[:2] for r in rows], 90)
    assert similar_documents(no_docs).count() == 0


def mined(rows, least, top):
    """Phrases of (lang, text) rows by counting every run of one to four words."""
    runs, totals = {}, Counter()
    for lang, text in rows:
        counts = runs.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, counts in runs.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + k] for q, of in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * of >= 80 * counts[q[i:i + k]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                     for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(expected)


@pytest.mark.parametrize("told, held", [(4_000_000, 4_000_000), (5, 50)])
def test_phrases(spark, monkeypatch, told, held):
    """A cut-off list of frequent ids and counts handed on early change nothing."""
    monkeypatch.setattr("gridcast.llm.collocations.TOLD_IDS", told)
    monkeypatch.setattr("gridcast.llm.collocations.HELD_PAIRS", held)
    rng = random.Random(2)
    words = ["Ab", "b", "ç", "d-e", "\x00", "f\xa0g", "漢字", "it's"]
    rows = [(lang, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " ? "]) for _ in range(n)))
            for lang in ("en", "de", None) for n in (0, 1, 2, 40, 300)]
    rows += [("en", "of course not " * 50), ("en", None), (None, None), ("fr", "once only")]
    found = phrases(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=6, top=40)
    assert sorted(map(tuple, found.collect())) == mined(rows, 6, 40)


def test_phrases_of_no_documents(no_docs):
    assert phrases(no_docs).count() == 0


def test_dense_and_sparse_counts_agree():
    ids = np.random.default_rng(1).integers(0, 30, 5_000).astype(np.uint64)
    expected = Counter((a, b) for a, b in zip(ids.tolist(), ids[1:].tolist()) if a and b)
    for top in (0, 7, 29):
        counts = PairCounts(np.arange(1, top + 1, dtype=np.uint64)[::-1])
        counts.add(ids)
        found = [np.concatenate(c) for c in zip(counts.merged(), counts.dense())]
        assert dict(zip(zip(found[0].tolist(), found[1].tolist()), found[2].tolist())) == expected


def negatives(rows, is_anchor):
    """All hard negatives by scoring every pair."""
    rows = [(v, [math.floor(256 * x) for x in e], label) for v, e, label, *_ in rows
            if None not in (v, e, label) and all(x is not None and math.isfinite(x) for x in e)]
    found = []
    for anchor, own, label in rows:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(own, e)), v, other) for v, e, other in rows if v != anchor)
            for best, positive, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best][:5]
                found += [(anchor, positive, i + 1, v, -best, -s) for i, (s, v, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [8_192, 40])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) / 3).round(2).tolist(), int(rng.integers(0, 3)), 0) for i in range(300)]
    rows += [(300, [0.0] * 6, 1, 0), (301, [], 1, 0), (302, [1.0, 2.0], 2, 0), (303, None, 1, 0), (304, [1.0] * 6, None, 0),
             (305, [math.nan] * 6, 1, 0), (306, [None] * 6, 1, 0), (307, [math.inf] * 6, 1, 0), (None, [1.0] * 6, 1, 0),
             (308, rows[10][1], 1, 0), (309, rows[10][1], 2, 0), (310, [3e6] * 6, 2, 0), (312, [-3e6, 3e6] * 3, 1, 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, found)) == negatives(rows, lambda v: v % 10 == 0)
    assert len(found) > 300


def test_hard_negatives_of_no_vectors(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert hard_negatives(nothing, nothing).count() == 0
