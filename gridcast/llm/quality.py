"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts, every path from a root
becomes a rule (a conjunction of thresholds), and a lasso logistic fit keeps few
of them. The fitted rules are a Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import SPACE, read, text_of
from gridcast.session import materialize

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 20_000

#: Partitions of their statistics, a few megabytes that the fit passes over many times.
TRAINING_PARTS = 4

#: A rule is a tuple of (statistic, is above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text. For the empty text the mean word size and the shares of distinct words and lines are 1, others 0."""
    size = F.greatest(F.char_length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.char_length(F.regexp_replace(text, pattern, "")) / size

    words = F.size(F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""))
    return {
        "letters": share(r"\p{L}+"),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"\p{Nd}+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]+"),
        "stops": share(r"[.,]+"),
        "lines": share(r"\n+"),
        "log_size": F.log1p(F.char_length(text).cast("double")),
        "word_size": size / F.greatest(words, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(F.split(text, f"{SPACE}+"))) / F.greatest(words, F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(F.split(text, "\n"))) / F.size(F.split(text, "\n")),
    }


def with_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns and the statistics of the text, NULL counting as empty."""
    return docs.select(*kept, *[c.cast("double").alias(n) for n, c in statistics(text_of()).items()])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """Column expression over the statistics, 0 to 1."""
        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    found = F.lit(True)
    for name, above, threshold in rule:
        found &= (F.col(name) > threshold) if above else (F.col(name) <= threshold)
    return found


def tree_rules(forest, names: list[str]) -> list[Rule]:
    """Every path from a root to a node below it, once."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found.setdefault(path)
        if node.subtreeDepth():
            split = node.split()
            name, threshold = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, False, threshold)))
            walk(node.rightChild(), (*path, (name, True, threshold)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return list(found)


def fit_rules(rows: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 5e-4) -> RuleEnsemble:
    """Fit an ensemble on rows of statistics and a 0/1 ``label``.

    Without rows, or with one class only, the ensemble has no rules and scores
    the share of label 1 (0.5 without rows).
    """
    counts = rows.agg(F.count("*"), F.sum("label")).first()
    share = counts[1] / counts[0] if counts[0] else 0.5
    if share in (0, 1) or not counts[0]:
        return RuleEnsemble((), {0: -5.0, 1: 5.0}.get(share, 0.0))
    names = [c for c in rows.columns if c != "label"]
    vectors = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7, seed=1).fit(vectors)
    rules = tree_rules(forest, names)
    hits = materialize(rows.select("label", array_to_vector(
        F.array(*[holds(r).cast("double") for r in rules])).alias("features")))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(hits)
    weighted = tuple((r, float(w)) for r, w in zip(rules, fit.coefficients) if w)
    return RuleEnsemble(weighted, float(fit.intercept))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, chosen by a hash of their doc_id.

    The limit bounds the chosen labels, so they are broadcast and no text is shuffled.
    """
    chosen = (labels.where(allowed & F.col(label).isNotNull())
                    .select("doc_id", F.col(label).cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose labels a model must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_model(spark: SparkSession, folder: str, limit: int = TRAINING_ROWS) -> RuleEnsemble:
    """An ensemble fitted on the labelled documents of ``folder`` outside the held-out fold."""
    rows = training_rows(read(spark, folder, "documents"), read(spark, folder, "labels"),
                         "quality", ~held_out(5, 0), limit)
    return fit_rules(materialize(with_statistics(rows, "label").repartition(TRAINING_PARTS)))


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row; empty and NULL texts are scored like any other."""
    score = with_statistics(docs, "doc_id").select("doc_id", model.score().alias("score"))
    return score.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns."""
    marks = {f"_{n}": c.cast("double") for n, c in statistics(text_of()).items()}
    own = RuleEnsemble(tuple((tuple((f"_{n}", a, t) for n, a, t in r), w) for r, w in model.rules), model.intercept)
    return docs.withColumns(marks).where(own.score() >= threshold).select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, quality_model(spark, folder)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
