"""Small made-up documents with every odd case the operators have to bear."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

PROSE = (
    "The keeper of the lamp wrote to the harbour that a storm was in the north and that the boats had to wait for it. "
    "In the morning it is calm, and the people of the town go to the shore with bread and a song for the crew. "
    "It is said that a light was seen in the fog, and that the bell of the old church was heard to the end of the bay."
)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, bucket string, label int, hash string, private string, counts int"


def document(doc_id, text, lang="en"):
    return (doc_id, text, lang, None, len(text or ""), "clash", 1, None, "x", None)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, ties, repeated rows, a very long text, and columns whose names operators may use."""
    rows = [
        document(1, PROSE), document(2, PROSE), document(3, None), document(4, ""), document(5, " \n\t "), document(6, "one"),
        document(7, PROSE, None), document(7, PROSE, None), document(None, PROSE), document(None, None, None),
        document(8, "wave " * 60_000), document(9, "é😀 " * 40), document(10, "9" * 20_000 + " a@b.co"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_json():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
