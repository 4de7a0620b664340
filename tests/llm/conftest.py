"""Small documents, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ra", "tu", "ve", "so", "ni", "Pe", "do", "é", "ß"]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(prose(i, 20 + 7 * i))) for i in range(12)]
    base = prose(3, 41)
    rows += [(100 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 40, 4)]  # near copies
    rows += [(40 + i, " ".join([*prose(50 + i, 15), *prose(99, 20), *prose(70 + i, 15)])) for i in range(6)]  # a shared passage
    rows += [(60, rows[0][1]), (61, rows[0][1]), (62, None), (63, ""), (64, " \t\n "), (65, "one two"), (66, "one  two")]
    rows += [(67, "same line\nsame line\nother"), (68, " ".join(prose(5, 60_000))), (69, "x" * 5000), (65, "one two"), (None, "a b c")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names an operator might use itself."""
    rows = [(i, t, "en", f"host{(i or 0) % 3}" if i != 62 else None, 7, "z", 1.0) for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words int, hash string, score double"
    ).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
