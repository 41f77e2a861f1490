"""License scans: winnowed fingerprints find where a license text may stand, an alignment says how much of it does.

Of every WINDOW neighbouring word n-grams of a template, the one with the smallest hash goes into an
inverted index. Any stretch that a document shares with a template and that is long enough contains
such an n-gram, so one lookup for each n-gram of the document finds all candidates. Candidates that
would place a template at about the same word are aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm import license_texts
from sheetflow.llm.hashing import Words, slices

GRAM_WORDS = 3
WINDOW = 4
#: How many words a document may have added or left out up to any place of a template: BAND, or one in BAND_SHARE of a long one.
BAND, BAND_SHARE = 12, 50
#: Share of a template's words that a match must cover.
LEAST_COVERAGE = 0.8
#: Capitals count as small letters, and all marks as blanks.
FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)
MATCHES = "doc_id long, license string, coverage double, start int, end int"


class Template:
    """A license text as word hashes, with the n-grams that the index has of it and their offsets."""

    def __init__(self, name: str, text: str):
        words = Words(pa.array([text]), FOLDED)
        shingles, _ = words.shingles(GRAM_WORDS)
        width = min(WINDOW, len(shingles))
        windows = np.lib.stride_tricks.sliding_window_view(shingles, width)
        offsets = np.unique(windows.argmin(1) + np.arange(len(windows)))
        order = np.argsort(shingles[offsets], kind="stable")
        self.name, self.words = name, words.hashes
        self.offsets, self.grams = offsets[order], shingles[offsets][order]
        self.least = LEAST_COVERAGE * len(self.words)
        self.band = max(BAND, len(self.words) // BAND_SHARE)

    def begins(self, shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in a text of ``size`` words the template would begin by n-grams they share, in order, and by how many of them."""
        low, high = (np.searchsorted(self.grams, shingles, side) for side in ("left", "right"))
        found = np.zeros(size + len(self.words), np.int32)
        for k in range(int((high - low).max(initial=0))):
            at = np.flatnonzero(high - low > k)
            np.add.at(found, at - self.offsets[low[at] + k] + len(self.words), 1)
        begins = np.flatnonzero(found)
        return begins - len(self.words), found[begins]

    def reachable(self, text: np.ndarray, begin: int, band: int) -> int:
        """How many of the template's words stand within ``band`` words of their place: no alignment there matches more."""
        found = np.zeros(len(self.words), bool)
        for at in range(begin - band, begin + band + 1):
            a, b = max(0, -at), min(len(self.words), len(text) - at)
            if a < b:
                found[a:b] |= self.words[a:b] == text[at + a : at + b]
        return int(found.sum())

    def places(self, text: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``matched, first, last`` word of each place where enough of the template stands."""
        size = len(self.words)
        if np.isin(self.words, text).sum() < self.least:
            return
        (begins, shared), taken = self.begins(shingles, len(text)), np.zeros(len(text), bool)
        whole = begins[(begins >= 0) & (begins + size <= len(text))]
        whole = whole[(text[whole] == self.words[0]) & (text[whole + size - 1] == self.words[-1])]
        for at in whole.tolist():  # exact copies need no alignment
            if not taken[at] and np.array_equal(text[at : at + size], self.words):
                taken[at : at + size] = True
                yield size, at, at + size - 1
        near, groups, at = min(self.band, size // 2), [], 0
        while at < len(begins):
            after = int(np.searchsorted(begins, begins[at] + near, "right"))
            groups.append((-int(shared[at:after].sum()), int(begins[at]), int(begins[after - 1])))
            at = after
        for _, a, b in sorted(groups):  # those that share most come first; others there would find the same place
            middle, band = (a + b) // 2, self.band + (b - a + 1) // 2
            if taken[min(max(0, middle + size // 2), len(text) - 1)] or self.reachable(text, middle, band) < self.least:
                continue
            matched, first, last = aligned(self.words, text, middle, band)
            if matched >= self.least:
                taken[first : last + 1] = True
                yield matched, first, last


def aligned(template: np.ndarray, text: np.ndarray, begin: int, band: int = BAND) -> tuple[int, int, int]:
    """The best alignment of a template near the diagonal at ``begin``: words matched, first and last word in the text.

    Each equal word counts 1, each word added, left out or replaced takes 1; only ``band`` words to
    either side of the diagonal are looked at.
    """
    width = 2 * band + 1
    places = np.arange(width)
    bits = width.bit_length()
    low = begin - band
    inside = np.zeros(len(template) + width, bool)
    inside[max(0, -low) : max(0, len(text) - low)] = True
    near = np.zeros(len(inside), np.uint64)
    near[inside] = text[max(0, low) : max(0, low) + int(inside.sum())]
    score, matched, first = (np.zeros(width + 1, np.int64) for _ in range(3))  # the last cell stays 0
    best = (0, 0, 0, -1)
    for i, word in enumerate(template):
        equal = (near[i : i + width] == word) & inside[i : i + width]
        across = score[:-1] + np.where(equal, 1, -1)
        left_out = score[1:] - 1 > across
        cell = np.where(left_out, score[1:] - 1, across)
        hit = equal & ~left_out
        count = np.where(left_out, matched[1:], matched[:-1] + hit)
        start = np.where(left_out, first[1:], np.where(hit & (matched[:-1] == 0), low + i + places, first[:-1]))
        # Words added to the text: the best cell to the left, less one for each step.
        top = np.maximum.accumulate(((cell + places) << bits) + places)
        source = top & ((1 << bits) - 1)
        cell = (top >> bits) - places
        alive = cell > 0
        score[:-1], matched[:-1], first[:-1] = cell * alive, count[source] * alive, start[source] * alive
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (int(score[k]), int(matched[k]), int(first[k]), low + i + k)
    return best[1:]


def license_matches(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, coverage, start, end`` for each place where a text has a license or notice.

    ``coverage`` is the share of the template's words found there in order; places are code points, the
    end exclusive. A license that stands in a text several times has a row for each place. Where places
    of several templates overlap, the one with the most matched words is reported. Null and empty texts
    have none. Rows that share an id are scanned each on its own. ``templates`` are texts by name, by
    default those of ``license_texts``.
    """
    named = license_texts.templates() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = [Template(*item) for item in named.items()]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = list(_matches(index, part))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [()] * 5, types, strict=True)], names)

    types, names = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()], ["doc_id", "license", "coverage", "start", "end"]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, MATCHES)


def _candidates(index: list[Template], shingles: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> dict[int, list[Template]]:
    """For each text, the templates that share an n-gram with it and are not too long for it."""
    found: dict[int, list[Template]] = {}
    known = np.flatnonzero(np.isin(shingles, np.concatenate([t.grams for t in index])))
    rows = np.searchsorted(bounds, known, "right") - 1
    for template in index:
        fits = sizes[rows] >= template.least
        for row in np.unique(rows[fits][np.isin(shingles[known[fits]], template.grams)]).tolist():
            found.setdefault(row, []).append(template)
    return found


def _matches(index: list[Template], part: pa.RecordBatch) -> Iterator[tuple]:
    words = Words(part.column("text"), FOLDED)
    shingles, bounds = words.shingles(GRAM_WORDS)
    raw = Words(part.column("text")).data
    for row, templates in sorted(_candidates(index, shingles, bounds, np.diff(words.first)).items()):
        first, last = int(words.first[row]), int(words.first[row + 1])
        text, grams = words.hashes[first:last], shingles[bounds[row] : bounds[row + 1]]
        places = [(*place, t) for t in templates for place in t.places(text, grams)]
        taken, kept = np.zeros(len(text), bool), []
        for matched, a, b, template in sorted(places, key=lambda p: (-p[0], len(p[3].words), p[1])):
            if not taken[a : b + 1].any():
                taken[a : b + 1] = True
                kept.append((a, b, template.name, matched / len(template.words)))
        if kept:
            begin = int(words.rows[row])
            chars = np.concatenate([[0], np.cumsum(raw[begin : words.rows[row + 1]] & 0xC0 != 0x80)])
            for a, b, name, coverage in sorted(kept):
                start, end = chars[words.starts[first + a] - begin], chars[words.ends[first + b] - begin]
                yield part.column("doc_id")[row].as_py(), name, coverage, int(start), int(end)
