import os

import pytest


@pytest.fixture(scope="session")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def docs(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, blanks, repeats, a very long text and columns with clashing names."""
    long = " ".join(f"word{i % 5000}" for i in range(30_000))
    rows = [
        (1, "one two three four five six seven.", "en", "a", 34, "x"), (2, "one two three four five six seven.", "en", "a", 34, "x"),
        (3, None, "en", None, None, None), (4, "", None, "a", 0, None), (5, " \t\n ", "de", "b", 4, "y"), (6, long, "en", "b", len(long), "y"),
        (7, "1234 5678", None, None, 9, "y"), (8, "für wider über", "de", "b", 14, "y"), (8, "für wider über", "de", "b", 14, "y"), (None, "ohne Kennung", "de", "b", 12, "y"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `key` string").withColumnsRenamed({}) \
        .selectExpr("*", "'clash' AS size", "'clash' AS hash", "'clash' AS tokens", "'clash' AS root")
