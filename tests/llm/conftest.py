"""A small corpus with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fingerprint string"


def corpus() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 120))), "en", f"s{i % 3}", 1, "x", "y") for i in range(60)]
    long_text = " ".join(rng.choices(words, k=30_000))
    rows += [(100, None, None, None, None, None, None), (101, "", "en", "s0", 0, "x", "y"), (102, " \t\n", "en", None, 3, "x", "y"),
             (103, long_text, "en", "s1", 1, "x", "y"), (104, long_text + "!", "en", "s1", 1, "x", "y"),
             (105, rows[3][1].replace(" ", "  "), "en", "s2", 1, "x", "y"), (106, rows[3][1], "de", "s2", 1, "x", "y"),
             (107, "Ünï 漢字   🙂 it's 12,5%", "de", "s2", 1, "x", "y"), (None, "a row without a number", "en", "s0", 1, "x", "y")]
    return rows + [rows[7], rows[7]]


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
