"""Toxicity classifier that is held steady under swaps of identity terms.

A logistic model over the words of a text. For every labelled text that
mentions a group, a copy is made in which each identity term in its sentences is
swapped for another, and a score change between the two is penalised: naming a
group then says little about toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.quality import held_out, training_rows
from gridcast.llm.tables import read
from gridcast.session import materialize

#: Identity terms; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "american", "arab"),
    ("immigrants", "refugees", "natives", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

#: Labelled rows that a model is fitted on, and features that it may weigh, at most.
TRAINING_ROWS, MODEL_FEATURES = 20_000, 4_000

#: Beginnings of words that count as features beside the whole words, for inflected forms.
STEMS = (4, 5)

#: Pull on the intercept towards 0. Without it, common clean texts push it so low that one telling word is not enough.
INTERCEPT_PULL = 0.01

_words = re.compile(r"\w+").findall


def swaps(groups=IDENTITY_TERMS) -> dict[str, str]:
    return {term: row[(i + 1) % len(row)] for row in groups for i, term in enumerate(row)}


def features(words: set[str]) -> set[str]:
    """The words and, marked with *, the stems of longer ones."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found = features(set(_words((text or "").lower()))) & self.weights.keys()
        total = self.intercept + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def informative_features(rows: DataFrame, limit: int = MODEL_FEATURES) -> list[str]:
    """Features of (text, label) rows whose presence tells the labels apart beyond chance.

    Ranked by the likelihood ratio of presence against label; the bar rises
    with the number of features tried. A feature must at least double or halve
    the share of label 1, which common words of long texts do not.
    """

    def present(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([list(features(set(_words((t or "").lower())))) for t in batch])

    listed = F.pandas_udf(present, "array<string>")
    counts = (rows.select("label", F.explode(listed("text")).alias("feature"))
                  .groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("k")).where("n > 1"))
    total, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    if not total or not toxic or toxic == total:
        return []

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, k, share = F.col("n"), F.col("k"), toxic / total
    rest = total - n
    ratio = 2 * (part(k, n * share) + part(n - k, n * (1 - share))
                 + part(toxic - k, rest * share) + part(total - toxic - n + k, rest * (1 - share)))
    bar = 2 * np.log(max(2, counts.count()))
    telling = (k / n >= 2 * share) | (k / n <= share / 2)
    best = counts.where(telling).select("feature", ratio.alias("ratio")).where(F.col("ratio") > float(bar))
    return [r["feature"] for r in best.orderBy(F.desc("ratio"), "feature").limit(limit).collect()]


def incidence(rows: DataFrame, names: list[str], groups=IDENTITY_TERMS) -> pd.DataFrame:
    """Per row: label, numbers of its features, and of those after the identity terms are swapped."""
    number = {f: i for i, f in enumerate(names)}
    other = swaps(groups)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(words):
            return sorted(number[f] for f in features(words) & number.keys())

        for batch in batches:
            words = [set(_words((t or "").lower())) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "own": [found(w) for w in words],
                                "swapped": [found({other.get(x, x) for x in w}) for w in words]})

    return rows.mapInPandas(mark, "label int, own array<int>, swapped array<int>").toPandas()


def fit(rows: DataFrame, groups=IDENTITY_TERMS, steadiness: float = 1.0, shrink: float = 1e-5,
        steps: int = 1_500) -> ToxicityModel:
    """Fit on at most a bounded sample of (text, label) rows; ``steadiness`` weighs the score changes.

    Without rows, or with one label only, every text scores the share of label 1.
    """
    names = informative_features(rows)
    seen = incidence(rows, names, groups)
    y = seen["label"].to_numpy(float)
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
    if not names:
        return ToxicityModel({}, float(np.log(share / (1 - share))))

    def flat(lists):
        return np.repeat(np.arange(len(y)), [len(x) for x in lists]), np.concatenate([np.asarray(x, int) for x in lists])

    (r, c), (rs, cs) = flat(seen["own"]), flat(seen["swapped"])
    n, m = len(y), len(names)

    def times(rows_, cols, w):
        return np.bincount(rows_, w[cols], n)

    # Both labels weigh the same in all, so the few texts with one telling word count.
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (n - y.sum()))
    # Adam on the log loss, the mean squared change under swaps, and a small ridge.
    w = np.zeros(m + 1)
    w[m] = np.log(share / (1 - share))
    first, second = np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        own = times(r, c, w)
        error = (1 / (1 + np.exp(-np.clip(own + w[m], -30, 30))) - y) * weight
        change = 2 * steadiness * (own - times(rs, cs, w)) / n
        slope = np.bincount(c, (error + change)[r], m) - np.bincount(cs, change[rs], m) + shrink * w[:m]
        slope = np.append(slope, error.sum() + INTERCEPT_PULL * w[m])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return ToxicityModel({f: float(x) for f, x in zip(names, w)}, float(w[m]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row and its whole text; NULL counts as empty."""

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    score = F.pandas_udf(run, "double")
    return (docs.select("doc_id", score(F.col("text").cast("string")).alias("score"))
                .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fold."""
    docs = read(spark, folder, "documents")
    # The sample is kept, so that fitting passes over it and not over the corpus.
    rows = materialize(training_rows(docs, read(spark, folder, "labels"), "toxic", ~held_out(3, 1), limit))
    return score_toxicity(docs, fit(rows)).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
