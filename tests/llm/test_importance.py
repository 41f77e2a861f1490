"""Importance resampling, against a plain computation over all documents."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from sheetflow.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)


def expected(docs, targets, longest=1, percent=10):
    found = [(i, *runs(t, longest)) for i, t in docs]
    s, t = Counter(b for _, f, _ in found for b in f), Counter(b for x in targets for b in runs(x, longest)[0])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = {}
    for i, f, n in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in f) // max(len(f), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, _, n in found if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def plan_of(plan):
    return {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in plan.collect()}


def test_plan_equals_brute_force(spark, small, docs):
    target = spark.read.parquet(f"{small}/benchmark.parquet")
    texts, wanted = [(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()]
    assert plan_of(importance.resampling_plan(docs, target)) == expected(texts, wanted)
    assert plan_of(importance.resampling_plan(docs, target, percent=50, longest=3)) == expected(texts, wanted, 3, 50)


def test_ties_go_to_smaller_ids(spark, monkeypatch):
    """With the noise taken out, all copies of a text have the same score."""
    monkeypatch.setattr(importance, "noise", lambda doc_id, seed: importance.F.lit(0).cast("long"))
    docs = spark.createDataFrame([(i, "w " * 20) for i in range(40)], "doc_id long, text string")
    ranks = {r.doc_id: r["rank"] for r in importance.resampling_plan(docs, docs).collect()}
    assert {i: r for i, r in ranks.items() if r} == {0: 1, 1: 2, 2: 3, 3: 4}


def test_odd_rows(odd_docs):
    plan = importance.resampling_plan(odd_docs, odd_docs, percent=100)
    rows = plan.collect()
    assert len(rows) == 10 and {r.doc_id for r in rows if r["rank"]} == {6}
    assert all(r.weight == 0 and r.n_features == 0 for r in rows if r.doc_id in (3, 4, 5))
    drawn = importance.resampled(odd_docs, odd_docs, percent=100)
    assert drawn.columns == odd_docs.columns and drawn.count() == 1
    assert importance.resampling_plan(odd_docs.limit(0), odd_docs).count() == 0
    assert importance.resampling_plan(odd_docs, odd_docs.limit(0)).count() == 10
