"""Rows that every text operator must cope with."""

from __future__ import annotations

import pytest

# Column names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, digest int, block int, score string"


@pytest.fixture(scope="session")
def awkward(spark):
    """Null, empty and very long texts, repeated rows and columns with clashing names."""
    long_text = "one two three four " * 40_000
    texts = [None, "", " \n\t ", "a", "a", "ÀÉ straße 漢字 😀", long_text, long_text, "x" * 20_000]
    rows = [(i, text, "id", None, 1, "s") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
