"""Documents that the tests of corpus operators share."""

from __future__ import annotations

import os
import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "word", "a b", "Ünï çødé 日本語 🎉", "x" * 5000, "same old text " * 400]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, blank, repeated and long texts, a null key, and columns named like those of results."""
    rows = [(i, text, -1, "kept") for i, text in enumerate(ODD_TEXTS)] + [(3, "word", -1, "kept"), (None, "no key", -1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, shard string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def sentence(draw: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(words))
