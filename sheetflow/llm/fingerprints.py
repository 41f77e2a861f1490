"""Document fingerprints whose size follows the document: every shingle hash below a fixed threshold.

Two such sketches can be merged by union and compared at any sizes, since both hold all hashes below
the same threshold. A short text would keep few hashes or none, so the LEAST smallest are kept in any
case; two sketches are then compared below the threshold up to which both are complete.
All functions are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetflow.llm.mixing import WORD

SHINGLE_WORDS = 5
#: One in so many hashes is kept, and at least LEAST of them.
ONE_IN = 8
LEAST = 64
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = LOWEST + (1 << 64) // ONE_IN


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words; of all words together if there are fewer, none if there is none."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    runs = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - size + 1, F.least(F.size(w), F.lit(1)))),
        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, size))))
    return _let(words, runs)


def sketch(text: Column) -> Column:
    """The kept shingle hashes of a text in ascending order. A null text has none, as an empty one."""
    hashes = F.sort_array(F.array_distinct(shingle_hashes(F.coalesce(text, F.lit("")))))
    return F.filter(hashes, lambda h, i: (h < THRESHOLD) | (i < LEAST))


def complete_to(kept: Column) -> Column:
    """The highest hash up to which a sketch lacks none."""
    return F.when(F.size(kept) < LEAST, F.lit(HIGHEST)).otherwise(F.greatest(F.element_at(kept, -1), F.lit(THRESHOLD - 1)))


def _common(a: Column, b: Column, use) -> Column:
    """``use`` with both sketches cut to where both are complete."""
    limit = F.least(complete_to(a), complete_to(b))
    return _let(limit, lambda top: use(F.filter(a, lambda h: h <= top), F.filter(b, lambda h: h <= top)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches; 1 if neither has a word."""
    share = lambda x, y: F.coalesce(F.try_divide(F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))), F.lit(1.0))
    return _common(a, b, share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has no word."""
    share = lambda x, y: F.coalesce(F.try_divide(F.size(F.array_intersect(x, y)), F.size(x)), F.lit(1.0))
    return _common(a, b, share)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    join = lambda x, y: F.filter(F.sort_array(F.array_union(x, y)), lambda h, i: (h < THRESHOLD) | (i < LEAST))
    return _common(a, b, join)


def printed(kept: Column) -> Column:
    """A sketch as text: hexadecimal hashes joined by blanks."""
    return F.array_join(F.transform(kept, lambda h: F.hex(h)), " ")
