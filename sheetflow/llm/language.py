"""Language identification with one Bloom filter for each language, stored bit by bit side by side.

A slot of the filter holds a bit for each language. Looking up an n-gram reads a few slots, and the
bits that are set in all of them name every language that has the n-gram. A text's counts by
language, less the share that the filter answers by mistake, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.hashing import distinct, mixed, slices, text_bytes

#: An n-gram belongs to a language if this share of its texts have it, and two at least.
LEAST_SHARE = 0.002
GRAM = 4
#: A text with fewer n-grams is too short to contradict its label.
LEAST_GRAMS = 20
#: Text bytes judged at a time.
SLICE = 1 << 19
#: Counted n-grams that a task holds before it passes them on.
HELD_GRAMS = 1 << 20
SLOTS = 1 << 21
PROBES = 3
UNDETERMINED = "und"
#: Letters in lower case and all bytes beyond ASCII stand for themselves, all else for a blank.
FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of bytes, packed into integers, and where each text's begin (and the last end)."""
    data, rows = text_bytes(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ", null_handling="replace"))
    data = FOLDED[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    ends = np.concatenate([[0], np.cumsum(kept)])[rows]
    data = data[kept].astype(np.uint64)
    each = np.maximum(np.diff(ends) - GRAM + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(each)])
    packed = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        packed = packed << np.uint64(8) | data[k : k + len(packed)]
    at = np.arange(bounds[-1]) + np.repeat(ends[:-1] - bounds[:-1], each)
    return packed[at], bounds


def slots(keys: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each key, one array for each probe."""
    spread = mixed(keys)
    for k in range(PROBES):
        yield (spread >> np.uint64(21 * k)) & np.uint64(SLOTS - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each 64 languages one array, a bit for each language in every slot.
    filters: list[np.ndarray]
    #: By language, how often its filter reports an n-gram that it was never given.
    mistakes: np.ndarray

    @classmethod
    def of(cls, known: dict[str, np.ndarray]) -> LanguageModel:
        """From the n-grams of each language; of languages that fit a text equally, the first is chosen."""
        languages = list(known)
        filters = [np.zeros(SLOTS, np.uint64) for _ in range(0, len(languages), 64)]
        mistakes = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1 << i % 64)
            for at in slots(known[language]):
                np.bitwise_or.at(filters[i // 64], at, bit)
            mistakes[i] = np.mean(filters[i // 64] & bit != 0) ** PROBES
        return cls(languages, filters, mistakes)

    def rates(self, texts: pa.Array) -> np.ndarray:
        """By text and language, the share of n-grams that the language has, from 0 to 1."""
        keys, bounds = grams(texts)
        places = list(slots(keys))
        shares = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    having = np.bitwise_and.reduce([self.filters[i // 64][at] for at in places])
                hits = (having >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64)
                shares[full, i] = np.add.reduceat(hits, bounds[full]) / np.diff(bounds)[full]
        return np.clip((shares - self.mistakes) / np.maximum(1 - self.mistakes, 1e-9), 0, 1)


def named(labelled: DataFrame, text_col: str, lang_col: str) -> tuple[DataFrame, dict[str, int]]:
    """``text, lang`` of all rows that have both, and how many rows each language has."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    return rows, {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from all rows that have both a text and a language.

    Without any such row the model finds every text UNDETERMINED.
    """
    rows, counts = named(labelled, text_col, lang_col)
    if not counts:
        return LanguageModel.of({UNDETERMINED: np.array([], np.uint64)})
    names = sorted(counts, key=lambda x: (-counts[x], x))  # common ones first

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(names)}
        held, waiting = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), []

        def record(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([(keys >> np.uint64(32)).astype(np.int32), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), n], ["at", "gram", "n"])

        for batch in batches:
            for part in slices(batch, "text", SLICE):
                keys, bounds = grams(part.column("text"))
                text = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
                pairs = distinct(text << np.uint64(32) | keys)  # an n-gram counts once for each text
                langs = np.array([place[lang] for lang in part.column("lang").to_pylist()], np.uint64)
                keys = langs[pairs >> np.uint64(32)] << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF)
                waiting.append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in waiting) > HELD_GRAMS:
                    held = summed(*map(np.concatenate, zip(held, *waiting, strict=True)))
                    waiting = []
                    if len(held[0]) > HELD_GRAMS:
                        yield record(*held)
                        held = held[0][:0], held[1][:0]
        yield record(*summed(*map(np.concatenate, zip(held, *waiting, strict=True))))

    by_gram = rows.mapInArrow(found, "at int, gram long, n long").groupBy("at", "gram").agg(F.sum("n").alias("n"))
    least = F.array(*[F.lit(max(2, int(LEAST_SHARE * counts[lang]))) for lang in names])
    table = by_gram.where(F.col("n") >= least[F.col("at")]).groupBy("at").agg(F.collect_list("gram").alias("grams")).toArrow()
    known = {lang: np.array([], np.uint64) for lang in names}
    for at, values in zip(table["at"].to_pylist(), table["grams"], strict=True):
        known[names[at]] = values.values.to_numpy().astype(np.uint64)
    return LanguageModel.of(known)


def has_letter(text: Column) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify(text: Column, df: DataFrame, model: LanguageModel) -> Column:
    """``struct<lang, score>`` for each text of ``df``, from the text alone.

    The score is the share of the text's n-grams that the chosen language has. A text that is null or
    has no letter is ``und`` with score 0. A text too short for an n-gram gets the most common
    language, with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], ["text"]), "text")
        rates = np.concatenate([np.zeros((0, len(shared.value.languages))), *(shared.value.rates(p.column(0)) for p in parts)])
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(rates.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(rates.max(1))], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), predicted(text)).otherwise(none)


def typical_shares(model: LanguageModel, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> np.ndarray:
    """By language, the median share of n-grams that its labelled texts, all of them, have in common with it."""
    rows, counts = named(labelled, text_col, lang_col)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(shared.value.languages)}
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                langs = part.column("lang")
                at = [place[lang] for lang in langs.to_pylist()]
                yield pa.record_batch([langs, shared.value.rates(part.column("text"))[np.arange(len(at)), at]], ["lang", "share"])

    found = rows.mapInArrow(own, "lang string, share double").groupBy("lang").agg(F.percentile_approx("share", 0.5).alias("share"))
    medians = {r["lang"]: r["share"] for r in found.collect()} if counts else {}
    return np.array([medians.get(lang, 0.0) for lang in model.languages])


def settled(text: Column, lang: Column, df: DataFrame, model: LanguageModel, typical: np.ndarray) -> Column:
    """The language that each text of ``df`` is in: its label, unless the text clearly contradicts it.

    A text is in no known language, and gets null, if it has no letter or has less than half of the
    n-grams in common with any language that texts of this language typically have. A label gives way if
    the text has less than 0.8 times the typical share for it, and 0.9 times that for another language.
    A short text keeps its label. A missing label is replaced by the nearest language.
    """
    shared = df.sparkSession.sparkContext.broadcast((model, typical))

    @F.arrow_udf("string")
    def judged(texts: pa.Array, labels: pa.Array) -> pa.Array:
        model, typical = shared.value
        chosen = []
        for part in slices(pa.record_batch([texts, labels], ["text", "lang"]), "text", SLICE):
            rates, long = model.rates(part.column("text")), np.diff(grams(part.column("text"))[1]) >= LEAST_GRAMS
            for label, rate, enough in zip(part.column("lang").to_pylist(), rates, long, strict=True):
                best = int(rate.argmax())
                own = model.languages.index(label) if label in model.languages else None
                if enough and rate[best] < typical[best] / 2:
                    chosen.append(None)
                elif label is None or own is not None and enough and rate[own] < 0.8 * typical[own] and rate[best] >= 0.9 * typical[best]:
                    chosen.append(model.languages[best])
                else:
                    chosen.append(label)
        return pa.array(chosen, pa.string())

    # Marked as not deterministic, or Spark would run it again for every later use of the column.
    return F.when(has_letter(text), judged.asNondeterministic()(text, lang.cast("string")))
