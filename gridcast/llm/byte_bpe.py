"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is serialised directly from a ranked byte vocabulary: every token's
bytes are mapped one to one to characters, its score is its negative rank, and
normalisation is the identity. Merging the best-scored pair first is then the
same as merging the lowest-ranked pair first.
"""

from __future__ import annotations

import base64
import os
from codecs import charmap_decode
from collections.abc import Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character with code point 256 + b: printable, never white space.
BYTE_CHARACTERS = "".join(map(chr, range(256, 512)))

#: Encoded pieces remembered by one task; the store is emptied before it would grow beyond.
CACHED_PIECES = 500_000

#: Characters of text that are encoded together, a single longer text aside.
BATCH_CHARS = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def as_characters(data: bytes) -> str:
    return charmap_decode(data, "strict", BYTE_CHARACTERS)[0]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    model = schema.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=schema.ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    trainer.model_type = schema.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer = model.normalizer_spec
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString()


class PieceCodec:
    """Encodes texts to packed ids (little-endian unsigned 32 bit) and remembers the pieces it has met."""

    def __init__(self, model: bytes, tokens: list[bytes]):
        import regex
        import sentencepiece

        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = tokens
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that aren't known yet, all in one call."""
        if len(self.known) + len(pieces.difference(self.known)) > CACHED_PIECES:
            self.known.clear()
        new = list(pieces.difference(self.known))
        coded = self.processor.encode([as_characters(p.encode()) for p in new], num_threads=1)
        self.known.update((piece, pack(f"<{len(ids)}I", *ids)) for piece, ids in zip(new, coded))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.pieces(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I")))


def encode_and_decode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Per row: doc_id, ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``decoded`` bytes.

    Every whole text is encoded, white space included; NULL and empty texts
    have no ids. Rows are independent, so repeated rows come back repeated and
    a NULL doc_id stays NULL; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((serialise_model(tokens), tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*vocabulary.value)
        names = ["doc_id", "token_ids", "decoded"]

        def batch(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
            packed = codec.encode(texts)
            decoded = [codec.decode(p) for p in packed]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], names)

        for rows in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(rows.column(0), rows.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= BATCH_CHARS:
                    yield batch(ids, texts)
                    ids, texts, held = [], [], 0
            yield batch(ids, texts)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, docs: DataFrame | None = None,
                  rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, folder, "documents") if docs is None else docs
    coded = encode_and_decode(docs, read_ranks(rank_file))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
