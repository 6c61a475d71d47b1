"""Documents that the text operators must cope with.  All texts are made up for
the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, document string, ids string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in sentences of ten."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(made))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty and very long texts, repeated rows, ties, and
    columns named like the operators' own results."""
    texts = [
        (1, prose(1, 120)),
        (2, prose(1, 120)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, "Hé! Ça va?  \x1c 漢字 don't ½ #1"),
        (7, "same " * 30_000),
        (8, "x" * 200_000),
        (None, prose(2, 80)),
        (10, prose(3, 5000)),
        (11, prose(4, 60)),
        (11, prose(4, 60)),
    ]
    return spark.createDataFrame([(i, t, "xx", 9.0, "clash", "clash", -1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
