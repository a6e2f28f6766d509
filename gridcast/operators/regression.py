"""Linear price regression for many series and forecast origins in one job.

The normal equations of a least-squares fit are sums over rows, so what an
origin may learn is a running total over the hours before it. One aggregation
and one running window therefore fit every (series, origin) at once, and no
later price can reach an earlier origin. Only the small linear system of each
origin is solved in Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.timefmt import is_weekend

#: Regressors of an hour, in the order of :func:`hour_features`.
FEATURES = ("constant", "gti", "wind", "weekend", "sin_day", "cos_day", "sin_half_day", "cos_half_day",
            "has_week_ago", "week_ago")

#: Share of each regressor's own sum of squares that is added to it, so that equal or absent regressors do no harm.
RIDGE = 1e-6


def hour_features(ts: Column, gti: Column, wind: Column, week_ago: Column) -> Column:
    """Weather, weekend, hour of day and the price a week earlier, where known, as an array."""
    angle = F.hour(ts) * (2 * math.pi / 24)
    return F.array(F.lit(1.0), F.coalesce(gti, F.lit(0.0)), F.coalesce(wind, F.lit(0.0)),
                   is_weekend(ts).cast("double"), F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle),
                   week_ago.isNotNull().cast("double"), F.coalesce(week_ago, F.lit(0.0)))


def fit_before(rows: DataFrame, origins: DataFrame, keys: Sequence[str], step: str = "hour") -> DataFrame:
    """(keys, origin, n_hours, mean_price, low, high, weights): what each origin learns from earlier rows.

    ``rows`` holds the keys, ts, price and ``features``, NULL where an hour has
    no weather. Origins must begin a ``step`` (hour or day), by which the
    rows are summed before the running totals. An origin without an earlier
    price is left out; without an earlier hour that also has weather, its
    ``weights`` are NULL.
    """
    n = len(FEATURES)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    x, y = F.col("features"), F.col("price")
    products = [x[i] * x[j] for i, j in upper] + [x[i] * y for i in range(n)]
    names = [f"s{k}" for k in range(len(products))]
    sums = (rows.where(y.isNotNull()).groupBy(*keys, F.date_trunc(step, "ts").alias("at"))
                .agg(*[F.sum(p).alias(name) for p, name in zip(products, names)], F.count("features").alias("n_hours"),
                     F.count("price").alias("n_prices"), F.sum("price").alias("total"), F.min("price").alias("low"),
                     F.max("price").alias("high")))
    marks = origins.select(*keys, "origin", F.col("origin").alias("at")).distinct()
    # At equal times the origin comes first, so its own hour is not among the earlier ones.
    earlier = (Window.partitionBy(*keys).orderBy("at", F.col("origin").isNull())
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (sums.unionByName(marks, allowMissingColumns=True)
                   .select(*keys, "origin", *[F.sum(c).over(earlier).alias(c)
                                              for c in (*names, "n_hours", "n_prices", "total")],
                           F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"))
                   .where(F.col("origin").isNotNull() & (F.col("n_prices") > 0)))

    def solve(sums: pd.Series) -> pd.Series:
        if not len(sums):
            return pd.Series([], dtype=object)
        flat = np.stack([np.asarray(s, float) for s in sums])
        i, j = np.array(upper).T
        gram = np.zeros((len(flat), n, n))
        gram[:, i, j] = gram[:, j, i] = flat[:, :len(upper)]
        size = np.sqrt(np.einsum("kii->ki", gram))
        size[size == 0] = 1.0
        gram = gram / size[:, :, None] / size[:, None, :] + RIDGE * np.eye(n)
        return pd.Series(list(np.linalg.solve(gram, (flat[:, len(upper):] / size)[..., None])[..., 0] / size))

    # Origins without such hours solve an all-zero system, whose weights are dropped again.
    weights = F.pandas_udf(solve, "array<double>")(F.array(*[F.coalesce(c, F.lit(0.0)) for c in names]))
    return (running.withColumn("weights", weights)
                   .select(*keys, "origin", "n_hours", (F.col("total") / F.col("n_prices")).alias("mean_price"),
                           "low", "high", F.when(F.col("n_hours") > 0, F.col("weights")).alias("weights")))


def predicted_price(features: Column) -> Column:
    """Price by the fitted columns of :func:`fit_before`, rounded to 4 decimals.

    It stays within the earlier prices' range, widened by its own width on both
    sides. Without weights it is the mean of the earlier prices.
    """
    linear = F.aggregate(F.zip_with(features, "weights", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    width = F.col("high") - F.col("low")
    bounded = F.least(F.greatest(linear, F.col("low") - width), F.col("high") + width)
    return F.round(F.coalesce(F.when(F.col("weights").isNotNull(), bounded), F.col("mean_price")), 4)
