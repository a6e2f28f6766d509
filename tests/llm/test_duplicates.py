"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from gridcast.llm.components import connected_components
from gridcast.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gridcast.llm.simhash import _spanning_links, drop_near_duplicates, near_duplicates, near_links


def key(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key(doc_id), doc_id))
    expected = Counter()
    for content, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update((doc_id, keep, len(members), doc_id == keep, digest) for _, _, doc_id in members)
    assert Counter(map(tuple, exact_duplicates(docs).collect())) == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)


def prints(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, rows):
    marks = [(doc_id, prints(text)) for doc_id, text, *_ in rows]
    groups = [{i} for i in range(len(marks))]
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 3 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    expected = Counter()
    for i, (doc_id, mark) in enumerate(marks):
        component = min((marks[k][0] for k in groups[i]), key=key)
        expected[doc_id, mark - (1 << 64) if mark >> 63 else mark, component] += 1
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    assert drop_near_duplicates(docs).columns == docs.columns


def test_dense_blocks_lose_no_link(spark):
    """Any bit may differ, the sign bit included."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 6, dtype=np.uint64).tolist()
    close = sorted({b ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 4), replace=False))
                    for b in base for _ in range(60)} | {b ^ 1 << 63 ^ 1 << k for b in base for k in (0, 30)})
    signed = {v: v - (1 << 64) if v >> 63 else v for v in close}
    names = {v: v for v in close}
    for i, a in enumerate(close):
        for b in close[:i]:
            if (a ^ b).bit_count() <= 3 and names[a] != names[b]:
                old, new = names[a], names[b]
                names = {k: new if v == old else v for k, v in names.items()}
    groups = defaultdict(set)
    for v, name in names.items():
        groups[name].add(signed[v])
    expected = {v: min(members) for members in groups.values() for v in members}

    links = near_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed.values()} == expected


def test_links_across_the_sign_bit():
    values = np.array([5, 5 ^ -2**63 ^ 1, 5 ^ -2**63 ^ 2**30], np.int64)
    assert len(_spanning_links(values, 2)) == 2


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 70)] + [(200, 201), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {i: 1 for i in range(1, 71)} | {200: 200, 201: 200}


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
