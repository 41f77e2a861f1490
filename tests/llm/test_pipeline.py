import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns, name
        docs = kept
    assert docs.count() > 150


def test_languages_decide(spark, medium):
    """Documents without a known language go, wrong and missing labels are mended, and all others stay as they are."""
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    texts = {r.lang: r.text for r in docs.where("n_chars between 500 and 2000").orderBy("doc_id").collect()}
    letters = random.Random(6)
    noise = "".join(letters.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(2000))
    made_up = [(-1, noise, "en"), (-2, "Привет всем читателям этой книги " * 9, "de"), (-3, texts["de"], "en"), (-4, texts["fr"], None), (-5, "Ja.", "de"), (-6, "12 34", "en")]
    added = spark.createDataFrame([(i, t, lang, "new", len(t)) for i, t, lang in made_up], docs.schema)
    _, stage = corpus_pipeline.STAGES[0]
    found = {r.doc_id: r.lang for r in stage(spark, docs.unionByName(added), medium).collect()}
    assert {i: lang for i, lang in found.items() if i < 0} == {-3: "de", -4: "fr", -5: "de"}
    assert {i: lang for i, lang in found.items() if i >= 0} == {r.doc_id: r.lang for r in docs.collect()}


def test_odd_and_empty_tables(spark, odd_docs, small):
    lasting = [1, 2, 6, 8, 8, None]
    left = {"language ID": lasting, "n-gram Jaccard join": [1, 3, 4, 5, 6, 7, 8, 8, None]}
    for name, stage in corpus_pipeline.STAGES:
        ids = [r.doc_id for r in stage(spark, odd_docs, small).collect()]
        if name in left:
            assert sorted(ids, key=str) == left[name], name
        elif name != "source mix":
            assert len(ids) == 10, name
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), small).count() == 0
