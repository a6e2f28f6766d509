"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change carries a document before and after it: an insert has no before, a
delete no after, a revision both. Counts after minus counts before are additive,
so a batch is summed on its own and totals are sums over committed batches.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.byte_bpe import SPLIT_PATTERN
from gridcast.llm.tables import read
from gridcast.session import scratch_path

KEYS = ("source", "lang", "tokenizer")
STATE = "struct<text: string, source: string, lang: string>"


def inserts(docs: DataFrame) -> DataFrame:
    """(before, after) changes that add every row of ``docs``."""
    return docs.select(F.lit(None).cast(STATE).alias("before"),
                       F.struct(*[F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")]).alias("after"))


def signed_counts(changes: DataFrame, rank_file: str, version: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens): what a table of changes adds to the totals.

    NULL texts count as empty documents; NULL sources and languages are groups
    of their own. Groups whose counts cancel out stay, with zeros.
    """
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = changes.sparkSession.sparkContext.broadcast({base64.b64decode(t): int(r) for t, r in pairs})

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        coder = tiktoken.Encoding("counting", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in texts:
            yield pd.Series([len(coder.encode_ordinary(t)) if t else 0 for t in batch], dtype="int64")

    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")),
                   F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc")))
    states = (changes.select(F.explode(F.filter(both, lambda s: s["doc"].isNotNull())).alias("s"))
                     .select("s.sign", "s.doc.*"))
    counted = states.select("sign", "source", "lang", F.pandas_udf(count, "long")("text").alias("n"))
    return (counted.groupBy("source", "lang", F.lit(version).alias("tokenizer"))
                   .agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens")))


def _commits(spark: SparkSession, store: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed(spark: SparkSession, store: str) -> dict[str, str]:
    """Committed batches and the folders of their counts."""
    files, folder = _commits(spark, store)
    if not files.exists(folder):
        return {}
    names = [s.getPath().getName().split("=", 1) for s in files.listStatus(folder)]
    return {batch: f"{store}/counts/{attempt}" for batch, attempt in (n for n in names if len(n) == 2)}


def commit_batch(counts: DataFrame, store: str, batch: str) -> bool:
    """Add a batch's signed counts to ``store`` once; False if the batch is there already.

    The counts are written to a folder of their own first. The batch counts
    from the moment its marker appears, so a run that dies before leaves the
    totals as they were and can be repeated. One writer at a time commits to a
    store.
    """
    if "=" in batch or "/" in batch:
        raise ValueError("a batch name must not contain = or /")
    spark = counts.sparkSession
    if batch in committed(spark, store):
        return False
    attempt = uuid.uuid4().hex
    counts.write.parquet(f"{store}/counts/{attempt}")
    files, folder = _commits(spark, store)
    return files.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{batch}={attempt}"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches, without empty groups."""
    folders = list(committed(spark, store).values())
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    counts = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return (counts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .where("documents <> 0 or tokens <> 0"))


def token_totals(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of the corpus, loaded as one batch of inserts into a new store."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    version = os.path.basename(rank_file).split(".")[0]
    store = scratch_path(spark, "token-totals")
    commit_batch(signed_counts(inserts(read(spark, folder, "documents")), rank_file, version), store, "initial-load")
    return totals(spark, store)
