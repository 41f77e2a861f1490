"""Join of documents whose word n-grams overlap, by chosen paths.

Each document's set of n-grams is represented by SKETCH tokens, one for each of as many hash functions,
so that two sets share a token with the probability of their Jaccard similarity. A run splits all sets
by one or two of the tokens, sampled at random, splits the parts that are still large a few times more, and
compares all pairs within a part once it is small or hardly splits. Sampling ``1 / similarity``
tokens on average keeps a pair together on one path at any depth as expected. Runs are repeated until
the target recall.

The pairs found so tie documents into clusters of candidates. All pairs within a cluster are then
compared by their full n-gram sets, in blocks of bounded size, so a link in a cluster is never lost,
and a document's links are counted without writing them out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.components import components
from sheetflow.llm.hashing import BASE, Words, mixed, slices
from sheetflow.llm.work import whole_groups, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Tokens of a set.
SKETCH = 64
#: Parts of more than PART sets are split again, SPLITS times before they are counted anew, up to DEPTH splits in all.
PART, SPLITS, DEPTH = 100, 3, 10
#: Where a token is common to this share of a part on average, a split leaves most of it together. One bit of each of BITS tokens tells.
ALIKE, BITS = 0.7, 16
#: Larger parts are compared in pairs of blocks of about so many sets.
PART_BLOCK = 8192
#: Sets compared at once in the full check, from each of two blocks.
BLOCK = 256
#: Standard errors by which a sketch may fall short of the similarity.
SLACK = 3
PATHS = "key long, rep long, bits int"
FACTORS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``."""
    together = 1.0
    for _ in range(DEPTH):  # by the first token, or by the second, which one node in some has
        together = 1 - (1 - similarity * together) * (1 - (1 / similarity - 1) * similarity * together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text with a word: two digests of its words, and its tokens."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            shingles, bounds = words.shingles(SHINGLE_WORDS)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            tokens = np.empty((len(full), SKETCH), np.uint32)
            for k, factor in enumerate(FACTORS):
                tokens[:, k] = np.minimum.reduceat(shingles * factor, bounds[full]) >> np.uint64(32)
            begin = words.first[full]
            place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(begin, np.diff(words.first)[full]).astype(np.uint64)
            digests = [np.add.reduceat(mixed(words.hashes + place * f), begin).view(np.int64) for f in (BASE, FACTORS[0])]
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(full)), *map(pa.array, digests), pa.array([t.tobytes() for t in tokens], pa.binary())],
                ["doc_id", "digest", "digest2", "tokens"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH)


def _split(paths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and paths of the parts into which each set goes from its path."""
    chosen = mixed(paths)
    second = (chosen >> np.uint64(40)).astype(float) / (1 << 24) < 1 / SIMILARITY - 1
    rows = np.concatenate([np.arange(len(paths)), np.flatnonzero(second)])
    which = np.concatenate([chosen % np.uint64(SKETCH), (chosen[second] >> np.uint64(8)) % np.uint64(SKETCH)])
    return rows, mixed(paths[rows] * BASE + which * FACTORS[1] + tokens[rows, which.astype(np.int64)])


def _deeper(batches: Iterator[pa.RecordBatch], splits: int = SPLITS) -> Iterator[pa.RecordBatch]:
    """From rows of ``key`` (the path so far), ``rep`` and ``tokens`` to rows of the paths after some splits, with a bit of each of BITS tokens."""
    for batch in batches:
        tokens = _matrix(batch.column("tokens"))
        rows, paths = np.arange(len(tokens)), batch.column("key").to_numpy().view(np.uint64)
        for _ in range(splits):
            kept, paths = _split(paths, tokens[rows])
            rows = rows[kept]
        bits = ((tokens[:, :BITS] & 1) << np.arange(BITS, dtype=np.uint32)).sum(1).astype(np.int32)
        yield pa.record_batch([pa.array(paths.view(np.int64)), batch.column("rep").take(pa.array(rows)), pa.array(bits[rows])], ["key", "rep", "bits"])


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each connects to by edges ``a, b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _tied(tokens: np.ndarray, least: float) -> np.ndarray:
    """The first set that each connects to by sets which share ``least`` tokens.

    A set once reached is not compared with others that were, so near copies take few comparisons.
    """
    root = np.arange(len(tokens))
    rest, left = root[1:], np.ascontiguousarray(tokens[1:].T)
    first, reached = 0, [0]
    while len(rest):
        if not reached:
            first, reached = rest[0], [rest[0]]
            rest, left = rest[1:], left[:, 1:]
        near = (left == tokens[reached.pop()][:, None]).view(np.uint8).sum(0, dtype=np.uint8) >= least
        if near.any():
            root[rest[near]] = first
            reached.extend(rest[near])
            rest, left = rest[~near], left[:, ~near]
    return root


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties the sets of each part whose tokens look similar enough."""
    least = SKETCH * SIMILARITY - SLACK * math.sqrt(SKETCH * SIMILARITY * (1 - SIMILARITY))
    for table in whole_groups(batches):
        keys, reps, tokens = table["key"].to_numpy(), table["rep"].to_numpy(), _matrix(table["tokens"])
        found = []
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        large = np.diff(cuts) > PART
        for a, b in zip(cuts[:-1][large], cuts[1:][large], strict=True):
            found.append(np.stack([np.arange(a, b), a + _tied(tokens[a:b], least)]))
        rows, step = np.flatnonzero(~np.repeat(large, np.diff(cuts))), 1
        while True:  # all pairs of rows in a part, by their distance
            rows = rows[rows + step < len(keys)]
            rows = rows[keys[rows] == keys[rows + step]]
            if not len(rows):
                break
            for some in np.array_split(rows, len(rows) // 50_000 + 1):
                near = (tokens[some] == tokens[some + step]).sum(1) >= least
                found.append(np.stack([some[near], some[near] + step]))
            step += 1
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
        root = connected(len(keys), a, b)
        tied = np.flatnonzero(root != np.arange(len(keys)))
        yield pa.record_batch([pa.array(reps[tied]), pa.array(reps[root[tied]])], ["a", "b"])


def candidates(sets: DataFrame) -> DataFrame:
    """Edges ``a, b`` that tie similar sets of ``rep, tokens`` together."""
    runs = F.explode(F.array(*[F.lit(int(x)) for x in mixed(np.arange(1, runs_needed() + 1, dtype=np.uint64)).view(np.int64)]))
    paths = sets.select(runs.alias("key"), "rep", "tokens").mapInArrow(partial(_deeper, splits=1), PATHS)
    leaning = [F.abs(2 * F.avg(F.shiftright("bits", k).bitwiseAND(1)) - 1) for k in range(BITS)]
    parts = []
    for depth in range(1, DEPTH + 1, SPLITS):
        paths = written(paths, "paths")
        if parts and paths.isEmpty():
            break
        shared = paths.groupBy("key").agg(F.count("*").alias("n"), (reduce(Column.__add__, leaning) / BITS).alias("alike")).where("n > 1")
        done = (F.col("n") <= PART) | (F.col("alike") >= ALIKE) | F.lit(depth + SPLITS > DEPTH)
        blocks = shared.where(done).select("key", F.ceil(F.col("n") / PART_BLOCK).cast("int").alias("blocks"))
        parts.append(paths.drop("bits").join(blocks, "key"))
        large = paths.drop("bits").join(shared.where(~done).select("key"), "key")
        paths = large.join(sets, "rep").select("key", "rep", "tokens").mapInArrow(_deeper, PATHS)
    whole = reduce(DataFrame.unionByName, parts)
    # Each set meets every block of its part once.
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = whole.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "rep")
    dealt = met.join(sets, "rep").repartition("key").sortWithinPartitions("key", "rep")
    return dealt.mapInArrow(_candidates, "a long, b long")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = Words(part.column("text")).shingles(SHINGLE_WORDS)
            own = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            rest = [part.column(c) for c in ("rep", "copies", "cluster", "blocks")]
            yield pa.record_batch([*rest, pa.array(own, pa.binary())], ["rep", "copies", "cluster", "blocks", "shingles"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    of, element = of[common[element]], number[element[common[element]]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    of, element = of[order], element[order]
    width = 4096
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(element, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[of[a:b], element[a:b] - first] = 1
        total += has @ has.T
    return total


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the links of each set within a pair of blocks, and ties linked sets together."""
    for table in whole_groups(batches):
        keys, reps, copies, block = (table[c].to_numpy() for c in ("key", "rep", "copies", "block"))
        packed = table["shingles"]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in packed.slice(a, b - a)]
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = _overlaps(sets)
            linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
            np.fill_diagonal(linked, False)
            own = block[a:b]
            if own.min() != own.max():  # within a block, pairs are counted where the block meets itself
                linked &= own[:, None] != own
            root = connected(b - a, *np.nonzero(linked))
            out.append((reps[a:b], linked @ copies[a:b], reps[a:b][root]))
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["rep", "links", "root"])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, group_id, n_links`` for each row with an id.

    Two documents are linked if the Jaccard similarity of their sets of SHINGLE_WORDS-word n-grams is
    SIMILARITY or more; a shorter text has one n-gram of all its words. ``n_links`` counts the other
    documents linked to this one, copies included. ``group_id`` is the smallest id among all that links
    connect. A text that is null or has no word is never linked. Rows with a null id are left out, and
    rows that share an id are copies of each other only if their words are equal.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = written(rows.mapInArrow(_sketches, "doc_id long, digest long, digest2 long, tokens binary"), "sketches")
    # Texts of the same words are one set with many copies, so large groups of copies stay small here.
    classes = sketches.groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
    classes = written(classes, "text_classes")

    clusters = components(candidates(classes.select("rep", "tokens")))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "root").join(classes.select("rep", "copies"), F.col("node") == F.col("rep"))
    members = written(members.select("rep", "copies", F.col("root").alias("cluster"), "blocks"), "clusters")
    texts = rows.join(members, rows["doc_id"] == members["rep"]).select("rep", "copies", "cluster", "blocks", "text")
    sets = texts.mapInArrow(_shingle_sets, "rep long, copies long, cluster long, blocks int, shingles binary")
    # Each set meets every block of its cluster once.
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("key", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
    met = met.select("key", "rep", "copies", "block", "shingles").repartition("key").sortWithinPartitions("key", "rep")
    links = written(met.mapInArrow(_links, "rep long, links long, root long"), "links")

    groups = components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.drop("tokens").join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    found = found.select(
        "digest", "digest2", F.coalesce("root", "rep").alias("group_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = sketches.select("doc_id", "digest", "digest2").join(found, ["digest", "digest2"]).select("doc_id", "group_id", "n_links")
    empty = rows.where(~F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)))
    return worded.unionByName(empty.select("doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links")))
