"""Byte-level BPE round trips, token totals and source mixing."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

from gridcast.llm import byte_bpe, mixing, token_rollup

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no rank file")


@pytest.fixture(scope="module")
def coder():
    tokens = byte_bpe.read_ranks(RANKS)
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})


@needs_ranks
def test_ids_and_round_trip(docs, rows, coder):
    found = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks(RANKS)).collect()
    expected = Counter((i, np.array(coder.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in rows)
    assert Counter((r[0], bytes(r[1]), bytes(r[2])) for r in found) == expected


@needs_ranks
def test_every_token_is_encoded_by_the_model(coder):
    """The model finds each token of the vocabulary from its characters, as the reference encoder does."""
    tokens = byte_bpe.read_ranks(RANKS)
    codec = byte_bpe.PieceCodec(byte_bpe.serialise_model(tokens), tokens)
    texts = [t.decode() for t in tokens if t.isascii()]
    assert codec.encode(texts) == [np.array(coder.encode_ordinary(t), "<u4").tobytes() for t in texts]


@needs_ranks
def test_totals_follow_inserts_revisions_and_deletes(spark, coder, tmp_path):
    def doc(text, source="a"):
        return (text, source, "en")

    schema = f"before {token_rollup.STATE}, after {token_rollup.STATE}"
    batches = {"first": [(None, doc("one two three")), (None, doc("four", "b")), (None, doc(None, None))],
               "second": [(doc("one two three"), doc("one")), (doc("four", "b"), None)]}
    store = f"file://{tmp_path}/store"
    assert token_rollup.totals(spark, store).count() == 0
    for name, changes in batches.items():
        counts = token_rollup.signed_counts(spark.createDataFrame(changes, schema), RANKS, "v1")
        assert token_rollup.commit_batch(counts, store, name)
        assert not token_rollup.commit_batch(counts, store, name)
    found = {tuple(r) for r in token_rollup.totals(spark, store).collect()}
    assert found == {("a", "en", "v1", 1, len(coder.encode_ordinary("one"))), (None, "en", "v1", 1, 0)}


def test_targets_share_out_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found["a"] == 30 and found[None] == 0
    assert found["b"] == pytest.approx(970 * 2 / 3) and found["c"] == pytest.approx(970 / 3)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 17), f"s{i % 4 * (i % 3 > 0)}") for i in range(4000)],
                                 "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    taken = (found["copies"] * found["size"]).groupby(found["source"]).sum()
    target = found.groupby("source")["target"].first()
    assert ((taken - target).abs() < 0.03 * target + 20).all()
    assert abs(taken.sum() - found["size"].sum()) < 60
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert dict(zip(found["doc_id"], found["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_mix_of_odd_rows(docs, no_docs, rows):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    assert all(r["copies"] == 0 for r in found if r["size"] == 0)
    assert all(0 <= r["copies"] <= 3 for r in found)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(no_docs).count() == 0 and mixing.mixed_documents(no_docs).count() == 0
