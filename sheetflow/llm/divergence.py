"""Source divergence audit: which sources of a language use its words differently, and which words.

Only words in enough documents of a language count. They are found by refining prefixes: documents are
counted by the first bytes of their words, prefixes in too few documents are discarded, and only words
that begin with a kept prefix are looked at with more bytes, until whole words remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.hashing import BASE, Words, distinct, mixed, slices
from sheetflow.llm.language import FOLDED
from sheetflow.llm.marks import marked, marks
from sheetflow.llm.work import written

#: Documents of its language that a term must be in.
LEAST_DOCUMENTS = 3
#: Bytes of the prefixes that are counted before whole terms are.
LEVELS = (5, 9)
#: Terms reported for each language and source.
MOST_TERMS = 200
#: Text bytes that are taken apart at a time, and numbers in a block of terms by sources.
SLICE = 1 << 20
BLOCK = 1 << 20
#: Bits that number the texts of a slice. A slice of several texts has no more texts with terms than bytes.
TEXT_BITS = np.uint64(20)


class Terms(Words):
    """The terms of a text column. ``langs`` has a number for the language of each text."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        super().__init__(texts, FOLDED)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.lang = langs.to_numpy().astype(np.uint64)[self.text]

    def prefixes(self, size: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A hash of 64 - TEXT_BITS bits for each term, shared by the terms of its language that begin with the same ``size`` bytes."""
        total, starts = self.lang[places], self.starts[places]
        sizes = np.minimum(self.ends[places] - starts, size)
        for k in range(0, size, 8):
            # Eight bytes at a time; those behind the prefix are cut off.
            bits = (8 * np.clip(sizes - k, 0, 8)).astype(np.uint64)
            most = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << (bits & np.uint64(63))) - np.uint64(1))
            total = mixed(total * BASE + (self.eights[np.minimum(starts + k, len(self.data))] & most))
        return total >> TEXT_BITS

    @cached_property
    def eights(self) -> np.ndarray:
        """The eight bytes from each place on, as one number."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def having(self, size: int, kept: np.ndarray | None) -> np.ndarray:
        """Places of the terms that begin with a kept prefix of ``size`` bytes."""
        if kept is None:
            return np.arange(len(self.starts))
        return np.flatnonzero(marked(kept, self.prefixes(size)))

    def texts_by_prefix(self, size: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prefixes of the terms at ``places``, each once, and how many texts have them."""
        number = np.cumsum(np.diff(self.first) > 0) - 1  # of texts with terms
        pairs = distinct(self.prefixes(size, places) << TEXT_BITS | number[self.text[places]].astype(np.uint64))
        each = pairs >> TEXT_BITS
        begins = np.flatnonzero(changes(each))
        return each[begins], np.diff(np.append(begins, len(each)))

    def strings(self, places: np.ndarray) -> pa.Array:
        sizes = self.ends[places] - self.starts[places]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[places] - offsets[:-1], sizes)
        text = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[at]))
        return text.cast(pa.string())


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first one does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def kept_prefixes(rows: DataFrame, size: int, before: int, kept: np.ndarray | None, least: int) -> np.ndarray:
    """Marks the prefixes of ``size`` bytes that enough documents of a language have.

    If two prefixes share a mark, some that could go stay; the last count, of whole terms, is exact. Only terms whose shorter prefix, of ``before`` bytes, was kept are looked at.
    """
    known = rows.sparkSession.sparkContext.broadcast(kept)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                terms = Terms(part.column("text"), part.column("lang_key"))
                found, n = terms.texts_by_prefix(size, terms.having(before, known.value))
                yield pa.record_batch([found.astype(np.int64), n], ["prefix", "n"])

    counts = rows.select("text", "lang_key").mapInArrow(counted, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    return marks(counts.where(F.col("n") >= least), "prefix")


def kept_terms(rows: DataFrame, least: int = LEAST_DOCUMENTS, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``lang, term, n, sources``: each term in enough documents, how often it occurs, and how often in each source."""
    size, kept = 0, None
    for longer in levels:
        kept = kept_prefixes(rows, longer, size, kept, least)
        size = longer
    known = rows.sparkSession.sparkContext.broadcast(kept)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                # Texts of a source side by side, so that one sort by term also brings its sources together.
                part = part.take(pa.array(np.argsort(part.column("group_key").to_numpy())))
                terms = Terms(part.column("text"), part.column("lang_key"))
                left = terms.having(size, known.value)
                left = left[np.argsort(terms.hashes[left], kind="stable")]
                term, text = terms.hashes[left], terms.text[left]
                group = part.column("group_key").to_numpy()[text]
                begins = np.flatnonzero(changes(term, group))
                n = np.diff(np.append(begins, len(left)))
                n_docs = np.add.reduceat(changes(term, text).astype(np.int64), begins) if len(begins) else begins
                yield pa.record_batch([group[begins], terms.strings(left[begins]), n, n_docs], ["group_key", "term", "n", "n_docs"])

    by_source = rows.select("text", "lang_key", "group_key").mapInArrow(counted, "group_key long, term string, n long, n_docs long")
    by_source = by_source.groupBy("group_key", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    # Names join the sums, so that only keys move with the terms.
    by_source = by_source.join(F.broadcast(rows.select("group_key", "lang", "source").distinct()), "group_key")
    # A term's list is as long as its language has sources.
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return by_term.where(F.col("n_docs") >= least).drop("n_docs")


def share(count, size, divide: Callable):
    """A count's smoothed share of ``size`` in billionths, plus 1; for columns and for arrays of whole numbers.

    Divided in two steps, since the whole product may not fit into 64 bits.
    """
    part = (count + 1) * 31_250
    return divide(part, size) * 32_000 + divide(part % size * 32_000, size) + 1


def whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def pair_sums(terms: DataFrame, groups: dict[str, tuple[list[str], np.ndarray]]) -> DataFrame:
    """``lang, source, item, value``: how far each source is from each other one, summed over all terms.

    ``groups`` has the sources of each language and the sizes that their shares refer to. The terms are
    compared in blocks, and only sums leave a task.
    """
    known = terms.sparkSession.sparkContext.broadcast(groups)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, sizes = known.value[lang]
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                lists = batch.column("sources").filter(pc.equal(langs.indices, code))
                step = max(1, BLOCK // len(names))
                for begin in range(0, len(lists), step):
                    block = lists.slice(begin, step)
                    entries = block.flatten()
                    counts = np.zeros((len(block), len(names)), np.int64)
                    column = pc.index_in(entries.field("source"), pa.array(names, pa.string())).to_numpy()
                    counts[pc.list_parent_indices(block).to_numpy(), column] = entries.field("n").to_numpy()
                    q = share(counts, sizes, np.floor_divide)
                    for i in range(len(names)):
                        total[i] += ((q[:, i : i + 1] - q) ** 2 // q).sum(0)
        for lang, total in sums.items():
            names = known.value[lang][0]
            for name, values in zip(names, total, strict=True):
                yield pa.record_batch([pa.array([lang] * len(names), pa.string()), pa.array([name] * len(names), pa.string()), names, values],
                                      ["lang", "source", "item", "value"])

    found = terms.select("lang", "sources").mapInArrow(summed, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS,
          text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    In part ``pair``, the items are the other sources of the language, and the value is the chi-squared
    distance to them over all kept terms. In part ``term``, they are terms that the source uses more
    than its language does, the ``most_terms`` with the highest values. Ties are ranked by item.

    A null text, language or source counts as empty text, and repeated rows count singly. A source
    without terms has distances, but no terms. If a language has no kept term, its distances are 0. An
    empty table gives an empty audit. The sources of all languages are listed on the driver: the result
    has a row for each pair of them anyway.
    """
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, lang_col, source_col))
    rows = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source"),
                       F.xxhash64(lang).alias("lang_key"), F.xxhash64(lang, source).alias("group_key"))
    terms = written(kept_terms(rows, least), "kept_terms")

    each = terms.select("lang", F.explode("sources").alias("s"), "term", F.col("n").alias("lang_n"))
    each = each.select("lang", "s.source", "term", "s.n", "lang_n")
    sizes = each.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_size"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = written(groups.na.fill(0), "source_sizes")

    listed = {}
    for row in groups.orderBy("lang", "source").collect():
        names, totals = listed.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        totals.append(row["size"] + row["n_terms"])
    sums = pair_sums(terms, {lang: (names, np.array(totals, np.int64)) for lang, (names, totals) in listed.items()})
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p = share(F.col("n"), F.col("size") + F.col("n_terms"), whole)
    q = share(F.col("lang_n"), F.col("lang_size") + F.col("n_terms"), whole)
    apart = each.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    value = whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    typical = apart.select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)
