"""Small corpora with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

# Made up for the tests: nulls, empty and blank texts, repeated rows, odd characters, one long text.
ODD_TEXTS = [
    (1, "The cat sat on the mat and looked at the moon."),
    (2, None), (3, ""), (4, " \t\n "), (5, "one"), (6, "two words"),
    (7, "don't stop <|endoftext|> it's 2024, naïve café"), (8, "ÅNGSTRÖM İstanbul ΣΊΣΥΦΟΣ 東京 éa"),
    (9, "a b c\x1cd\x85e"), (10, "word " * 30000), (None, "no id here"),
    (12, "The cat sat on the mat and looked at the moon."),
    (12, "The cat sat on the mat and looked at the moon."),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows, with extra columns whose names clash with those of results."""
    rows = [(i, t, "x", "y", 7) for i, t in ODD_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, start string, score string, length int").repartition(3)
