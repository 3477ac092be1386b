"""Small document tables with the odd rows that every operator must stand."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, label string, count int"


@pytest.fixture
def make_docs(spark):
    """DataFrame of (doc_id, text[, lang, source]) with further columns whose names operators use inside."""

    def build(rows):
        filled = [(*row, *[None] * (4 - len(row)), None, "extra", "extra", 7) for row in rows]
        return spark.createDataFrame(filled, DOCUMENTS)

    return build


def prose(seed: int, n: int) -> str:
    """``n`` made-up words, a different sequence for every seed."""
    import random

    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture
def odd_rows():
    """Null, empty, blank and very long texts, repeated rows and null ids."""
    long_text = prose(99, 30_000)
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, long_text), (6, "ties ties"), (7, "ties ties"),
            (8, "line\nline\n\nline"), (8, "line\nline\n\nline"), (None, "no id at all"), (None, None)]
