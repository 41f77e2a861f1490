"""Toxicity scores on held-out documents, and on rows made up for the tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sheetflow.llm import queries, toxicity


def test_held_out_documents(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxic_documents(spark, medium).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.predicted for r in rows) and hits >= 0.6 * sum(r.toxic for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_short_runs_of_words(spark):
    """Neither word is bad by itself, only both together; the words are made up for the test."""
    random = np.random.default_rng(2)
    letters = np.array([*"abcdefghij"])
    fillers = ["".join(random.choice(letters, 5)) for _ in range(300)]
    rows = []
    for i in range(1500):
        words = list(random.choice(fillers, 30))
        at = sorted(random.choice(28, 2, replace=False))
        words[at[0] : at[0] + 1] = ["zork", "plim"] if i % 3 == 0 else ["zork"]
        if i % 3 == 1:
            words.insert(at[1] + 3, "plim")
        rows.append((i, " ".join(words), int(i % 3 == 0), "xx"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.fit(docs.where("doc_id < 1200"), docs)
    found = docs.where("doc_id >= 1200").select("toxic", toxicity.toxicity(F.col("text"), docs, model).alias("score")).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in found) > 0.9 * len(found)


def test_long_texts_are_learnt(spark):
    """All toxic texts are long ones; the words are made up for the test."""
    rows = [(i, " ".join(["vork" if i % 2 else "lim", *(f"word{(i * k) % 97}" for k in range(3000 if i % 2 else 30))]), i % 2, "xx") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.fit(docs, docs)
    found = docs.select("toxic", toxicity.toxicity(F.col("text"), docs, model).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == r.toxic for r in found)


def test_only_labelled_texts_move(spark):
    """Texts are encoded before any shuffle, and each meets all its labels; the rows are made up for the test."""
    docs = spark.createDataFrame([(1, "one two"), (2, "three"), (3, None), (None, "four"), (5, "five"), (6, "")], "id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 1), (6, 0), (7, 1)], "id int, label int")
    languages = toxicity.fit_languages(docs.withColumn("lang", F.lit("xx")), "text", "lang")
    texts = toxicity.dealt(docs, labels, languages)
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.index("Exchange") < plan.index("MapInArrow")
    found = [(tuple(c.codes[a:b]), int(label)) for c in toxicity.Chunk.all_of([texts.toArrow().combine_chunks().to_batches()[0]])
             for a, b, label in zip(c.bounds[:-1], c.bounds[1:], c.wanted, strict=True)]
    one, three, none = (tuple(toxicity.word_codes(pa.array([t]))[0]) for t in ("one two", "three", ""))
    assert sorted(found) == sorted([(one, 1), (three, 0), (three, 1), (none, 0)])


def test_best_cut():
    """Of strengths 3, 2, 1 and 0, the first two are mostly toxic."""
    assert toxicity.best_cut(np.array([0.0, 3, 1, 2]), np.array([50, 10, 50, 10]), np.array([1, 9, 2, 8])) == 1.5


def test_blocks_of_texts_do_not_touch():
    texts = ["one two three", "", None, "three one", "two"]
    codes, bounds = toxicity.word_codes(pa.array(texts, pa.string()))
    network = toxicity.Network.new(np.unique(codes), np.ones(3))
    each = [network.logits(*toxicity.word_codes(pa.array([t], pa.string())))[0] for t in texts]
    assert np.allclose(network.logits(codes, bounds), each, atol=1e-5)


def test_odd_rows(odd_docs):
    labelled = odd_docs.withColumn("toxic", (F.col("doc_id") == 6).cast("int"))
    for rows in (labelled, labelled.limit(0)):
        model = toxicity.fit(odd_docs, rows)
        found = odd_docs.select("doc_id", toxicity.toxicity(F.col("text"), odd_docs, model).alias("score")).collect()
        assert len(found) == 10 and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found if r.doc_id in (3, 4, 5)}) == 1
