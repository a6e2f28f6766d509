"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products of whole-number vectors. Every row is stored with its
angle to the nearest of a few reference directions. An anchor's angle to that
direction and the row's own bound the angle between the two, so the cosine and,
times both norms, the score. Exact scores are computed only for
rows whose bounds reach into the wanted window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import materialize

#: Vector components are multiplied by this and rounded down.
SCALE = 256

#: Reference directions. They are the first rows at hand: any choice gives the same result.
REFERENCES = 16

#: Rows and anchors that meet in one task, and anchors multiplied at a time.
BLOCK_ROWS, BLOCK_ANCHORS, ANCHORS_AT_ONCE = 8_192, 1_024, 64

#: Share of the norms' product by which bounds are widened, far above the rounding errors of stored angles.
SLACK = 1e-6


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, point): rows with an id, a label and a vector of finite numbers, as whole numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("point"))


def matrix(points: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, the shorter filled up with zeros. Numbers are held where any inner product fits 64 bits."""
    most = math.isqrt(2**62 // max(1, width))
    found = np.zeros((len(points), width), np.int64)
    for row, point in zip(found, points):
        row[:len(point)] = point
    return np.clip(found, -most, most)


def norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt((points.astype(np.float64) ** 2).sum(axis=1))


def angles(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every row to every reference direction; a right angle for rows of zeros."""
    lengths = np.maximum(norms(points), 1e-300)[:, None]
    return np.arccos(np.clip(points @ references.T / lengths, -1, 1))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where every partial sum is a whole number below 2^53."""
    if norms(a).max(initial=0) * norms(b).max(initial=0) < 2**52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, references: np.ndarray, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of every anchor with every row, from norms and angles alone.

    With the direction at angles s and t, the two are at least |s - t| and at most s + t apart.
    """
    home, angle, norm = (rows[c].to_numpy() for c in ("home", "angle", "norm"))
    to_home = angles(anchors, references)[:, home]
    scale = norms(anchors)[:, None] * norm
    along, across = np.cos(to_home) * np.cos(angle), np.sin(to_home) * np.sin(angle)
    slack = SLACK * scale + 1
    return scale * (along - across) - slack, scale * (along + across) + slack


def first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > most:
        near = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))


def search(anchors: pd.DataFrame, rows: pd.DataFrame, references: np.ndarray, same_label: bool, most: int) -> Iterator[tuple]:
    """(anchor_id, window, vec_id, score): the ``most`` best rows in each of an anchor's score windows."""
    width = references.shape[1]
    points, ids, labels = matrix(rows["point"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = anchors.iloc[at:at + ANCHORS_AT_ONCE]
        own = matrix(part["point"], width)
        low, high = score_bounds(own, references, rows)
        fits = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (part["vec_id"].to_numpy()[:, None] != ids)
        least = np.array([min(w, default=np.inf) for w in part["lows"]], float)[:, None]
        greatest = np.array([max(w, default=-np.inf) for w in part["highs"]], float)[:, None]
        if same_label and len(ids) > most:
            # At least ``most`` rows score no less than this.
            sure = np.partition(np.where(fits, low, -np.inf), -most, axis=1)[:, -most]
            least = np.maximum(least, sure[:, None])
        fits &= (high >= least) & (low <= greatest)
        wanted = np.flatnonzero(fits.any(axis=0))
        scores = inner(own, points[wanted])
        for anchor, scored, fit in zip(part.itertuples(), scores, fits[:, wanted]):
            for window, (lowest, highest) in enumerate(zip(anchor.lows, anchor.highs)):
                inside = np.flatnonzero(fit & (scored >= lowest) & (scored <= highest))
                for i in inside[first(scored[inside], ids[wanted[inside]], most)]:
                    yield anchor.vec_id, window, int(ids[wanted[i]]), int(scored[i])


def best_in_windows(anchors: DataFrame, rows: DataFrame, references: np.ndarray, blocks: tuple[int, int],
                    same_label: bool, most: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the ``most`` best ``rows`` per score window of each anchor.

    ``anchors`` has arrays ``lows`` and ``highs`` of its windows' limits. Every
    block of anchors meets every block of rows in a task of bounded size.
    """
    def block(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(search(left, right, references, same_label, most)) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

    ours = anchors.withColumn("a", block(blocks[0])).withColumn("b", every(blocks[1]))
    theirs = rows.withColumn("b", block(blocks[1])).withColumn("a", every(blocks[0]))
    found = ours.groupBy("a", "b").cogroup(theirs.groupBy("a", "b")).applyInPandas(
        run, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row of ``anchors``.

    Both tables have (vec_id, embedding, label). An anchor's positives are its best ``positives`` other rows of the
    same label; the negatives of each are the best rows of other labels that score
    between ``least_percent`` and ``most_percent`` % of it. Ties go to the smaller vec_id. Rows without an id, a
    label or a vector of finite numbers take no part. Shorter vectors count as filled up with zeros. Of rows that
    repeat an anchor's vec_id one is the anchor and none its positive; other repeated rows each take a place.
    """
    spark = vectors.sparkSession
    plain = usable(vectors)
    size = plain.agg(F.count("*").alias("rows"), F.max(F.size("point")).alias("width")).first()
    width = max(1, size["width"] or 0)
    chosen = matrix(plain.limit(REFERENCES).toPandas()["point"], width)
    chosen = chosen[norms(chosen) > 0] if norms(chosen).any() else np.eye(1, width, dtype=np.int64)
    references = chosen / norms(chosen)[:, None]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["point"], width)
            found = angles(points, references)
            home = found.argmin(axis=1)
            yield batch.assign(home=home, angle=found[np.arange(len(home)), home], norm=norms(points))

    rows = materialize(plain.mapInPandas(place, "vec_id long, label long, point array<long>, home int, angle double, norm double"))
    no_limit = [F.array(F.lit(v).cast("long")) for v in (-2**63, 2**63 - 1)]
    asked = materialize(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("row"))
                                       .select("vec_id", "row.*", no_limit[0].alias("lows"), no_limit[1].alias("highs")))
    blocks = (max(1, -(-asked.count() // BLOCK_ANCHORS)), max(1, -(-size["rows"] // BLOCK_ROWS)))

    near = materialize(best_in_windows(asked, rows, references, blocks, True, positives))
    share = F.col("score").cast("decimal(20,0)")
    limits = (near.select("anchor_id", F.struct(
        "rank", F.col("vec_id").alias("positive_id"), "score",
        F.ceil(share * least_percent / 100).cast("long").alias("low"),
        F.floor(share * most_percent / 100).cast("long").alias("high")).alias("w"))
        .groupBy("anchor_id").agg(F.array_sort(F.collect_list("w")).alias("w")))
    windows = asked.drop("lows", "highs").join(limits, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "point", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = best_in_windows(windows, rows, references, blocks, False, negatives)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
