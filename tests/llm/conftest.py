"""Small documents that the tests build, and where the public tokenizers lie."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: empty, null, blank, repeated, very long and odd texts.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank.\nA shared line of text.",
    "the quick brown fox jumps over the lazy dog near the old river bank.\n  A SHARED line of text. ",
    "the quick brown fox jumps over the lazy dog near the old river bank.\na shared line of text.",
    None, "", " \n\t ", "word", "a  b  c\n\n d  ", "J̌ İstanbul ΣΣ. Été, don't we'll <|endoftext|>",
    "日本語 \U0001f642 ▁x \x1c y \x00", "Is Is Is Is\n" * 50, "long words come here " * 4000,
]


@pytest.fixture(scope="session")
def docs(spark):
    """doc_id, text and a column whose name clashes with those of results."""
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
