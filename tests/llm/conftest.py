"""Rows that every operator on documents has to bear."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id BIGINT, text STRING, score STRING, n_words BIGINT, _id STRING, code ARRAY<INT>"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated rows, with extra columns named as results are."""
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "One two three four five.", 5: "ONE two three four five.",
        6: "word " * 40_000, 7: "a" * 100_000, 8: "é日🙂 \x00 </s> <|endoftext|>", 9: "One two three four five.",
    }
    rows = [(k, t, "x", k, None, [k]) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
