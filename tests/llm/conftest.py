"""Small invented documents with every oddity the operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, score string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnm") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids, near copies. The
    columns row, size and score clash with names the operators use."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    passage = prose(2, 60)
    texts = [base, base, near, None, "", "  \n\t ", "one", "one two", prose(3, 6000), "a" * 900,
             prose(4, 40) + " " + passage, prose(5, 50) + " " + passage + " tail", "É ß 文 ñ", "x " * 400]
    rows = [(i, t, "en" if i % 3 else None, ["b", "a", None][i % 3], None, "r", 1, "s") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, prose(6, 30), None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
