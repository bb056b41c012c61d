"""Small made-up tables for the text operators, and the tokenizers' folder."""

import os

import pytest

# Odd rows: null, empty and blank texts, repeats, a word of 5,000 letters,
# special strings of tokenizers, other scripts, and a null id.
ODD_TEXTS = [
    (1, "The cat sat on the mat. It was a good cat, and the mat was warm."), (2, None), (3, ""),
    (4, " \t\n "), (5, "x" * 5000), (6, "a <|endoftext|> b <s> c"), (7, "Füße  über\n\n日本語 👍🏽"),
    (8, "one two"), (8, "one two"), (None, "no number here at all"), (9, "ONE TWO"),
]


@pytest.fixture(scope="session")
def odd(spark):
    # Columns with the names of results are replaced by them.
    return spark.createDataFrame(
        [(i, t, 7, "old") for i, t in ODD_TEXTS],
        "doc_id bigint, text string, n_tokens int, score string").repartition(3)


@pytest.fixture(scope="session")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]
