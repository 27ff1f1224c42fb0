import os

import pytest

# The texts in these tests are made up; so is everything in them that looks like a credential.
ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "One two"),
    (5, "one  TWO"),
    (5, "one  TWO"),
    (None, "one two"),
    (6, "ünder é 中文 😀 " * 40),
    (7, "word " * 9000 + "\x1c end\x85"),
    (8, "x" * 20000),
]


@pytest.fixture
def odd(spark):
    """NULLs, empty and long texts, repeated rows and columns with clashing names."""
    rows = [(doc_id, text, "en", 0, "a", 1.0) for doc_id, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, row string, score double").coalesce(2)


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
