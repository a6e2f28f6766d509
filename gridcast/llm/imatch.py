"""I-Match document fingerprints over several randomised lexicon subsets.

The lexicon holds the terms of middling document frequency. A fingerprint has
one hash per lexicon subset, over the document's sorted distinct terms in that
subset. Subsets differ in density: dense ones tell close versions apart, sparse
ones still agree when much of a text has changed. Texts with few lexicon terms, such as
those in a rare language, are filled up with other terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import text_of
from gridcast.session import materialize

#: Distinct texts, as a share of all, that a lexicon term occurs in. The lower bound also bounds the
#: lexicon: with T distinct terms in the average text it holds at most T / LEAST_SHARE terms.
LEAST_SHARE, MOST_SHARE = 0.005, 0.1

#: Terms that a text is told by at least, if it has them. With fewer lexicon terms, others fill up.
LEAST_TERMS = 32

#: Repeated texts whose marks may be broadcast.
BROADCAST_COPIES = 1_000_000

#: A density of n splits the lexicon at random into n subsets, of which SUBSETS at most are used.
DENSITIES, SUBSETS = (4, 16, 64, 256), 16


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits, as 64-bit hashes."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def lexicon(docs: DataFrame) -> DataFrame:
    """(term, id): terms whose document frequency lies in the band; copies of a text count as one document."""
    texts = docs.select(text_of().alias("text")).withColumn("mark", F.xxhash64("text"))
    marks = texts.groupBy("mark").count()
    rows = marks.count()
    copied = materialize(marks.where("count > 1").select("mark", (1 / F.col("count")).alias("part")))
    small = copied.count() <= BROADCAST_COPIES
    shares = texts.join(F.broadcast(copied) if small else copied, "mark", "left")
    counts = (shares.select(F.coalesce("part", F.lit(1.0)).alias("part"), F.explode(terms(F.col("text"))).alias("term"))
                    .groupBy("term").agg(F.round(F.sum("part"), 6).alias("count")))
    return counts.where(F.col("count").between(LEAST_SHARE * rows, MOST_SHARE * rows)).select(
        "term", F.hash("term").alias("id"))


def spare_ids(found: Column) -> Column:
    """The LEAST_TERMS lowest ids of a text's terms, whatever their frequency."""
    return F.slice(F.array_sort(F.array_distinct(F.transform(found, lambda t: F.hash(t)))), 1, LEAST_TERMS)


def telling(known: Column, spare: Column) -> Column:
    """The ids of a text's lexicon terms, filled up with others to LEAST_TERMS.

    The lowest ids come first, so a text that loses or gains a term changes by a term or two.
    """
    missing = F.greatest(F.lit(0), LEAST_TERMS - F.size(known))
    return F.concat(known, F.slice(F.array_except(spare, known), F.lit(1), missing))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is then computed once and not in every pass of the body's own loops."""
    return F.element_at(F.transform(F.array(value), body), 1)


def subset_hashes(ids: Column) -> Column:
    """One 32-bit hash per subset over the sorted distinct term ids; 0 where the document has no term of it."""

    def of_density(terms_: Column, splits: int) -> Column:
        used = F.filter(F.transform(terms_, lambda t: F.struct(F.pmod(F.hash(t, F.lit(splits)), splits).alias("s"),
                                                               t.alias("t"))), lambda x: x["s"] < SUBSETS)

        def one(members: Column) -> Column:
            return F.when(F.size(members) > 0, F.hash(members["t"])).otherwise(0)

        numbers = F.lit(list(range(min(splits, SUBSETS))))
        return once(used, lambda u: F.transform(numbers, lambda n: one(F.filter(u, lambda x: x["s"] == n))))

    return once(F.array_sort(ids), lambda t: F.concat(*[of_density(t, splits) for splits in DENSITIES]))


def likeness(a: Column, b: Column) -> Column:
    """Of the subsets with terms in either fingerprint, the share on which both agree; 1 if equal."""
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) | (y != 0)), lambda x: x))
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) & (x == y)), lambda x: x))
    return F.when(a == b, 1.0).otherwise(agree / F.greatest(filled, F.lit(1)))


def printed(hashes: Column) -> Column:
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")))


def fingerprints(rows: DataFrame, keys: list[str], texts: list[str], known: DataFrame) -> DataFrame:
    """``rows`` without their ``texts``, but with the subset hashes of each under its name.

    ``keys`` identify a row, ``known`` is the lexicon. Terms are looked up row by
    row and gathered again by the keys. A NULL text counts as empty.
    """
    others = [c for c in rows.columns if c not in texts]

    def tagged(which: int, name: str) -> Column:
        return F.transform(f"_terms_{name}", lambda t: F.struct(F.lit(which).alias("which"), t.alias("term")))

    # One entry without a term keeps rows that have none.
    every = F.concat(F.array(F.struct(F.lit(-1).alias("which"), F.lit(None).cast("long").alias("term"))),
                     *[tagged(i, name) for i, name in enumerate(texts)])
    found = (rows.withColumns({f"_terms_{name}": terms(text_of(name)) for name in texts})
                 .withColumns({f"_spare_{name}": spare_ids(F.col(f"_terms_{name}")) for name in texts}))
    spares = [f"_spare_{name}" for name in texts]
    listed = found.select(*others, *spares, F.explode(every).alias("_t"))
    listed_terms = F.broadcast(known.select(F.col("term").alias("_term"), F.col("id").alias("_id")))
    kept = listed.join(listed_terms, F.col("_t.term") == F.col("_term"), "left").where("_id is not null or _t.which < 0")
    ids = [F.collect_list(F.when(F.col("_t.which") == i, F.col("_id"))).alias(name) for i, name in enumerate(texts)]
    gathered = kept.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in [*others, *spares] if c not in keys], *ids)
    return gathered.withColumns({name: subset_hashes(telling(F.col(name), F.col(f"_spare_{name}"))) for name in texts}).drop(*spares)
