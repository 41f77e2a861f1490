import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from sheetflow.llm.pieces import PieceEncoder, decode, encode, processor


@pytest.fixture(scope="module")
def own(model):
    return PieceEncoder(processor(Path(model).read_bytes()))


def test_ids_equal_the_library(own):
    pick = random.Random(3)
    letters = " ▁  \n\taeinrstlhABC.,\"$%0159éñ中文😀​\x00\r<s>x"
    texts = ["", " ", "a" * 5000, " " * 5000, *("".join(pick.choices(letters, k=pick.randrange(80))) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == own.library.encode(text), repr(text)


def test_documents_round_trip(spark, docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = docs.select("text", encode(F.col("text"), model).alias("ids")).select("*", decode(F.col("ids"), model).alias("back")).collect()
    assert all(r.ids == library.encode(r.text) and r.back == r.text for r in rows)


def test_odd_rows(odd_docs, model):
    rows = odd_docs.select("text", encode(F.col("text"), model).alias("ids")).select("*", decode(F.col("ids"), model).alias("back")).collect()
    assert len(rows) == 10 and all(r.back == (r.text or "") and bool(r.ids) == bool(r.text) for r in rows)
    assert odd_docs.limit(0).select(encode(F.col("text"), model)).count() == 0
