"""Importance resampling: draws the documents whose words look most like those of a target corpus.

Hashed word runs of both corpora fill two histograms. The log ratio of a bucket's shares is its gain,
the mean gain of a document's features is its weight, and weights with Gumbel noise added make the
highest scores a random draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.hashing import slices
from sheetflow.llm.work import written

#: Digits, small letters and everything beyond ASCII, in UTF-8; capitals are lowered before.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
#: Features are all runs of 1 to this many words.
LONGEST_RUN = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the other documents that is drawn.
PERCENT = 10
SEED = 2024
#: Text bytes that are joined and searched at a time.
JOINED_BYTES = 1 << 20


def hashed_runs(texts: pa.Array, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of a batch of texts: each one's text, its bucket, and the number of words by text.

    All texts are joined with a sentinel between them, so one search finds every word. The places where
    texts begin tell whose word it is, and whether a run of words crosses from one text into the next.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    joined = "\0".join(texts.to_pylist()).encode().lower()
    begins = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy() + 1)])
    words, places = [], []
    for match in WORD.finditer(joined):
        words.append(match[0])
        places.append(match.start())
    text = np.searchsorted(begins, np.array(places, np.int64), "right") - 1
    hashes = list(map(crc32, words))
    owners, buckets = [text], [np.array(hashes, np.int64) % BUCKETS]
    following = [b" " + w for w in words] if longest > 1 else []
    for run in range(2, longest + 1):
        # The checksum of a run continues that of the run without its last word.
        hashes = list(map(crc32, following[run - 1 :], hashes))
        same = text[run - 1 :] == text[: len(hashes)]
        owners.append(text[: len(hashes)][same])
        buckets.append(np.array(hashes, np.int64)[same] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(text, minlength=len(texts))


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_RUN) -> DataFrame:
    """``id, n_words, n_features, buckets`` for each row, the buckets packed as 32-bit integers."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", JOINED_BYTES):
                owners, buckets, n_words = hashed_runs(part.column("text"), longest)
                each = np.bincount(owners, minlength=len(part))
                packed = buckets[np.argsort(owners, kind="stable")].astype("<i4").tobytes()
                ends = np.concatenate([[0], np.cumsum(each * 4)])
                values = [packed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([part.column("id"), n_words, each, pa.array(values, pa.binary())], ["id", "n_words", "n_features", "buckets"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(found, f"id {kind}, n_words long, n_features long, buckets binary")


def histogram(found: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all features together."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for values in batch.column("buckets"):
                total += np.bincount(np.frombuffer(values.as_buffer(), "<i4"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], ["bucket", "n"])

    rows = found.select("buckets").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the log of its share in the target over that in the corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise times 1000, rounded down, from the id alone: the same in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampling_plan(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, longest: int = LONGEST_RUN,
                    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for each row of ``docs``; rank is null for those not drawn.

    Of the documents with LEAST_WORDS words or more, ``percent`` in a hundred are drawn by score, of
    equal ones the smaller id. A null, empty or blank text has no feature and weight 0. Rows that share
    an id, or have none, share their noise and count singly. An empty target leaves all gains to the
    corpus's own counts, and an empty table gives an empty plan.
    """
    found = written(features(docs, id_col, text_col, longest), "resampling_features")
    gain = docs.sparkSession.sparkContext.broadcast(gains(histogram(found), histogram(features(target, target_text_col, target_text_col, longest))))

    @F.arrow_udf("long")
    def weight(buckets: pa.Array) -> pa.Array:
        each = [np.frombuffer(b.as_buffer(), "<i4") for b in buckets]
        return pa.array([int(gain.value[b].sum()) // len(b) if len(b) else 0 for b in each], pa.int64())

    scored = found.select(F.col("id").alias("doc_id"), "n_words", "n_features", weight("buckets").alias("weight"))
    scored = written(scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "resampling_scores")

    # Scores are whole numbers within some ten thousands, so this table stays small whatever the corpus.
    fits = F.col("n_words") >= LEAST_WORDS
    by_score = scored.where(fits).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    within = F.row_number().over(Window.partitionBy("score", fits).orderBy(F.asc_nulls_last("doc_id")))
    rank = F.col("before") + within
    return scored.join(before, "score", "left").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(fits & (rank <= F.col("drawn")), rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, longest: int = LONGEST_RUN,
              id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """The drawn documents, with all their columns; rows that share a drawn id are all returned."""
    plan = resampling_plan(docs, target, percent, seed, longest, id_col, text_col, target_text_col)
    drawn = plan.where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs[id_col].eqNullSafe(F.col("_drawn")), "left_semi")
