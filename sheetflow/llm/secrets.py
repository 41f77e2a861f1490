"""Secret scans: credentials that a pattern describes, and strings that look random.

Random-looking strings are found by the Shannon entropy of a window that slides over each candidate.
The window's character counts are kept up to date: one character enters, one leaves, and only their
terms of the entropy change. All of it is SQL functions on the text column.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: By kind: a pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),  # runs match whole, so these two patterns may hold the least length
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: By character class: its characters, what a candidate must hold, and the least entropy of a window in bits.
CLASSES = {
    "random16": ("0123456789abcdefABCDEF-", r"^(?=[^0-9]*[0-9])(?=[^a-fA-F]*[a-fA-F])", 3.0),
    "random64": ("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-",
                 r"^(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])", 3.8),
    # Words and numbers joined without a blank hold fewer digits, or more of them in a row.
    "random36": ("0123456789abcdefghijklmnopqrstuvwxyz", r"^(?=(?:[^0-9]*[0-9]+[^0-9]){3})", 3.6),
    "random32": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^(?=(?:[^0-9]*[0-9]+[^0-9]){2})", 3.6),
}
KINDS = [*PATTERNS, *CLASSES]
WINDOW = 20
#: Texts that look random but are no secrets, in any case of letters: alphabets, counters and placeholders.
ALLOWED = ("0123456789", "abcdef", "qwerty", "deadbeef", "example", "xxxxxx")
#: Heads of image and font files written as text.
FILES = r"^(?:iVBORw0KGgo|R0lGOD|/9j/|d09GR)"
SPAN = "struct<start: int, kind: int, end: int, text: string>"
REMOVED = "[removed]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of a pattern's matches in code points; the lengths of what lies between give their places."""

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda pair: pair["match"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the credentials that PATTERNS describe: by kind leftmost and apart from each other."""

    def of(kind: str, pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, pattern, kind), lambda span: F.length(F.regexp_extract(span["text"], pattern, group)) >= least)

    return F.concat(*(of(kind, *rule) for kind, rule in PATTERNS.items()))


def _term(count: Column) -> Column:
    """What a character that occurs ``count`` times adds to the sum of count * log2(count)."""
    return F.element_at(F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)]), count + 1)


def _random_part(text: Column, characters: str, least_bits: float) -> Column:
    """``struct<first, last>``: where the first high window of a candidate begins and the last one ends.

    The entropy of a window is log2(WINDOW) less the mean of log2(count) over its characters.
    """
    most = WINDOW * (math.log2(WINDOW) - least_bits)

    def slide(state: Column, codes: Column) -> Column:
        into, out = codes["into"], codes["out"]
        more, fewer = F.element_at(state["counts"], into), F.element_at(state["counts"], F.greatest(out, F.lit(1)))
        change = _term(more + 1) - _term(more) + F.when(out > 0, _term(fewer - 1) - _term(fewer)).otherwise(0.0)
        total = state["total"] + F.when(into == out, 0.0).otherwise(change)
        counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == into).cast("int") - (i + 1 == out).cast("int"))
        at, high = state["at"] + 1, (state["at"] + 1 >= WINDOW) & (total <= most + 1e-9)
        return F.struct(
            at.alias("at"), total.alias("total"), counts.alias("counts"),
            F.when(high & (state["first"] < 0), at - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(high, at).otherwise(state["last"]).alias("last"))

    codes = F.filter(F.transform(F.split(text, ""), lambda c: F.instr(F.lit(characters), c)), lambda code: code > 0)
    begin = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.array_repeat(F.lit(0), len(characters)).alias("counts"),
                     F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    moves = lambda all_: F.arrays_zip(all_.alias("into"), F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), all_), 1, F.size(all_)).alias("out"))
    return F.aggregate(_let(codes, moves), begin, slide, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def entropy_spans(text: Column, kind: str) -> Column:
    """Spans of the random-looking parts of long strings of one character class.

    What is ALLOWED counts as a row of zeros, so it hides itself, but no key beside it.
    """
    characters, needs, least_bits = CLASSES[kind]
    pattern = f"[{characters.replace('-', '')}{'-' * ('-' in characters)}]{{{WINDOW},}}"
    long = F.filter(_matches(text, pattern, kind), lambda s: F.rlike(s["text"], F.lit(needs)) & ~F.rlike(s["text"], F.lit(FILES)))
    masked = lambda text: reduce(lambda t, word: F.regexp_replace(t, f"(?i){word}", "0" * len(word)), ALLOWED, text)

    def narrowed(span: Column) -> Column:
        part = lambda p: F.struct(
            (span["start"] + p["first"]).alias("start"), span["kind"].alias("kind"), (span["start"] + p["last"]).alias("end"),
            F.when(p["first"] >= 0, F.substr(span["text"], p["first"] + 1, p["last"] - p["first"])).alias("text"))
        return _let(_random_part(masked(span["text"]), characters, least_bits), part)

    return F.filter(F.transform(long, narrowed), lambda span: span["text"].isNotNull())


def secret_spans(text: Column) -> Column:
    """All secrets of a text: ``array<struct<start, kind, end, text>>`` in order, ``kind`` an index of KINDS.

    Places are code points from 0, the end exclusive. A random-looking string inside another span is
    not listed again. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def with_class(spans: Column, kind: str) -> Column:
        inside = lambda new, known: F.exists(known, lambda old: (old["start"] <= new["start"]) & (new["end"] <= old["end"]))
        return _let(spans, lambda known: F.concat(known, F.filter(entropy_spans(text, kind), lambda new: ~inside(new, known))))

    spans = pattern_spans(text)
    for kind in CLASSES:
        spans = with_class(spans, kind)
    return F.sort_array(spans)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, by: str = REMOVED) -> Column:
    """The text with ``by`` in place of every span; spans in order of their start, those that overlap are one.

    A null text stays null.
    """

    def cut(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        apart = (span["start"] > state["at"]) | (state["at"] == 0)
        kept = F.when(apart, F.concat(state["kept"], F.array(gap, F.lit(by)))).otherwise(state["kept"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    whole = F.aggregate(spans, begin, cut, lambda state: F.concat(F.array_join(state["kept"], ""), F.substr(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
