"""Substring dedup: passages that a corpus holds more than once are kept only where they come first.

Every run of consecutive sentences is hashed that begins or ends at a sentence and is just long
enough to have RUN_WORDS words. In long sentences, runs also begin and end at words chosen by hash. A run's first document keeps it; in all others its sentences go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.hashing import BASE, INVERSE, Words, mixed, slices
from sheetflow.llm.marks import marked, marks
from sheetflow.llm.secrets import replaced
from sheetflow.llm.work import written

#: Words that a run has at least.
RUN_WORDS = 25
#: A sentence of more words is also cut after the word with the smallest hash of every so many neighbours.
#: A run whose other side falls into such a sentence has RUN_WORDS words exactly. So any two texts that share
#: RUN_WORDS + 2 * LONG_SENTENCE words have a run in common, wherever the passage begins and ends.
LONG_SENTENCE = 12
SPANS = "doc_id long, hash long, start int, end int, again boolean"


def _least_of_neighbours(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Marks the smallest of every LONG_SENTENCE neighbouring hashes in a sentence; of equal ones, all."""
    if len(hashes) < LONG_SENTENCE:
        return np.zeros(len(hashes), bool)
    windows = np.lib.stride_tricks.sliding_window_view
    least = windows(hashes, LONG_SENTENCE).min(1)
    least[sentence[: len(least)] != sentence[LONG_SENTENCE - 1 :]] = 0
    return windows(np.pad(least, LONG_SENTENCE - 1), LONG_SENTENCE).max(1) == hashes


def sentence_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """``text, hash, start, end`` of all runs in a column, as arrays; places are code points in the text."""
    words = Words(texts)
    n, text = len(words.hashes), np.repeat(np.arange(len(texts)), np.diff(words.first))
    if not n:
        return (np.zeros(0, np.int64),) * 4
    # A sentence ends with a word that ends in . ! or ?, at a line break, or with the text.
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    last = np.isin(words.data[words.ends - 1], [*b".!?"])
    last[:-1] |= (breaks[words.starts[1:]] > breaks[words.ends[:-1]]) | (text[1:] != text[:-1])
    last[-1] = True
    ends = np.flatnonzero(last) + 1
    sizes = np.diff(ends, prepend=0)
    sentence = np.repeat(np.arange(len(ends)), sizes)
    long = sizes[sentence] > LONG_SENTENCE
    last |= long & _least_of_neighbours(words.hashes, sentence)
    cuts = np.flatnonzero(last) + 1
    begins = np.append(0, cuts[:-1])

    begins, cuts = begins[begins + RUN_WORDS <= n], cuts[cuts >= RUN_WORDS]
    enough, back_to = begins + RUN_WORDS, cuts - RUN_WORDS
    first = np.concatenate([begins, np.where(long[back_to], back_to, (ends - sizes)[sentence[back_to]])])
    final = np.concatenate([np.where(long[enough - 1], enough, ends[sentence[enough - 1]]), cuts])
    within = final <= words.first[text[first] + 1]
    first, final = np.divmod(np.unique(first[within] * (n + 1) + final[within]), n + 1)

    powers = np.cumprod(np.full(n, BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)])
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, INVERSE, np.uint64)]))
    hashes = mixed((sums[final] - sums[first]) * back[first]).view(np.int64)
    chars = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
    offset = chars[words.rows[text[first]]]
    return text[first], hashes, chars[words.starts[first]] - offset, chars[words.ends[final - 1]] - offset


def _runs(batches: Iterator[pa.RecordBatch], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Of each text the hashes of its runs, once each; or with ``known`` hashes, the runs that may have one or repeat another."""
    for batch in batches:
        for part in slices(batch, "text"):
            text, hashes, start, end = sentence_runs(part.column("text"))
            # Runs come in the order of their places, so all but the first of equal ones repeat it.
            again = np.ones(len(text), bool)
            again[np.unique(mixed(hashes.view(np.uint64) + text.astype(np.uint64) * BASE), return_index=True)[1]] = False
            if known is None:
                yield pa.record_batch([hashes[~again]], ["hash"])
                continue
            kept = np.flatnonzero(again | marked(known, hashes.view(np.uint64)))
            ids = part.column("doc_id").take(pa.array(text[kept]))
            yield pa.record_batch(
                [ids, hashes[kept], pa.array(start[kept], pa.int32()), pa.array(end[kept], pa.int32()), pa.array(again[kept])],
                ["doc_id", "hash", "start", "end", "again"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text column, and two more columns.

    ``_removed`` lists what went, as ``start, end`` in code points of the old text, and ``_first_in``
    the documents that keep it. The document with the smallest id keeps a passage, at its first place.
    Rows with the same id count as one document. Rows with a null id or text stay as they are, and a
    text that repeats others altogether becomes empty.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Most runs occur once. Only a hash and its count travel to find the others, whose places are looked up then.
    counts = texts.select("text").mapInArrow(lambda b: _runs(b, None), "hash long").groupBy("hash").agg(F.count("*").alias("n"))
    shared = docs.sparkSession.sparkContext.broadcast(marks(counts.where("n > 1"), "hash"))
    spans = written(texts.mapInArrow(lambda b: _runs(b, shared.value), SPANS), "repeated_runs")
    first = spans.groupBy("hash").agg(F.min("doc_id").alias("first"))
    removed = spans.join(first, "hash").where("again or first < doc_id")
    removed = removed.select("doc_id", "start", "end", "first")
    by_doc = removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"), F.sort_array(F.collect_set("first")).alias("first_in"))
    by_doc = written(by_doc.select(F.struct("*").alias("_found")), "repeats_by_document")

    # Texts that lose nothing stay where they are; only the others are brought together with their passages.
    losing = docs.sparkSession.sparkContext.broadcast(marks(by_doc.select("_found.doc_id"), "doc_id"))

    @F.arrow_udf("boolean")
    def loses(ids: pa.Array) -> pa.Array:
        return pa.array(marked(losing.value, ids.fill_null(0).to_numpy().view(np.uint64)))

    own = docs[id_col].cast("long")
    none = [F.array().cast("array<struct<start: int, end: int>>"), F.array().cast("array<bigint>")]
    may_lose = loses(own)
    joined = docs.where(may_lose).join(by_doc, own == F.col("_found.doc_id"), "left")
    cut = F.when(F.col("_found").isNotNull(), replaced(docs[text_col], F.col("_found.removed"), "")).otherwise(docs[text_col])
    changed = joined.select(
        *(cut.alias(c) if c == text_col else docs[c] for c in docs.columns),
        F.coalesce("_found.removed", none[0]).alias("_removed"), F.coalesce("_found.first_in", none[1]).alias("_first_in"))
    return docs.where(~may_lose).select("*", none[0].alias("_removed"), none[1].alias("_first_in")).unionAll(changed)
