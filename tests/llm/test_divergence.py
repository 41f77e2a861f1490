"""The source divergence audit, against a plain computation over all documents."""

import re
from collections import Counter, defaultdict

from sheetflow.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows):
    """``rows`` are ``(text, lang, source)``."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for one, s in counts if one == lang]
        together = sum((counts[lang, s] for s in sources), Counter())

        def shares(counter, kept=kept):
            size = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 1) // size for t in kept}

        q, by_source = shares(together), {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other) for other, o in by_source.items() if other != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_equals_brute_force(spark, docs):
    found = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected([(r.text, r.lang, r.source) for r in docs.collect()])


def test_odd_rows(odd_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    found = [tuple(r) for r in divergence.audit(odd_docs).collect()]
    assert set(found) == expected(rows) and len(found) == len(set(found))
    assert divergence.audit(odd_docs.limit(0)).count() == 0


def test_language_without_kept_terms(spark):
    docs = spark.createDataFrame([("one", "en", "a"), ("two", "en", "b"), (None, "en", None)], "text string, lang string, source string")
    assert {tuple(r) for r in divergence.audit(docs).collect()} == expected([tuple(r) for r in docs.collect()])


def test_prefixes_are_counted_by_text():
    """Each text counts once for a prefix, and prefixes of different languages are apart; the words are made up for the test."""
    import pyarrow as pa

    texts = ["abcdefghijk abcdefghixy abcdefgh", "", None, "ABCDEFGHI", "abcdefghi", "ab"]
    terms = divergence.Terms(pa.array(texts), pa.array([1, 1, 1, 1, 2, 1]))
    for size, want in ((5, [1, 1, 2]), (9, [1, 1, 1, 2])):
        found, n = terms.texts_by_prefix(size, terms.having(0, None))
        assert len(set(found)) == len(found) and sorted(n) == want
    assert "hashes" not in vars(terms)  # whole terms are not looked at for prefixes


def test_large_shares_are_exact():
    import numpy as np

    count, size = 7_000_000_000_000, 9_123_456_789_012
    got = divergence.share(np.array([count]), np.array([size]), np.floor_divide)[0]
    assert got == 1 + 1_000_000_000 * (count + 1) // size
