"""Toxicity scores from a convolutional text classifier with hashed word embeddings.

Filters over one, two and three words respond to short runs, wherever they stand in a text. Only a
filter's strongest response counts. All labelled texts take part in the training: in every pass, tasks
teach their texts to copies of the network, and what the copies learnt is averaged. Then a threshold is
found for each language, from all labelled texts again, so that a score means the same in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.hashing import Words, distinct, slices
from sheetflow.llm.language import FOLDED, LanguageModel
from sheetflow.llm.language import fit as fit_languages
from sheetflow.llm.marks import marked, marks
from sheetflow.llm.work import written

#: About so many texts, and so many bytes of text at most, are taught to one copy of the network.
CHUNK_TEXTS = 4096
CHUNK_BYTES = 64 << 20
#: A word code is a slot of SLOT_BITS bits, and a tag that tells apart most words of one slot.
SLOT_BITS = 20
#: Words that fewer labelled texts have say nothing.
LEAST_TEXTS = 4
#: Standard errors that count as one in an embedding.
SURE = 10
#: With more texts than these, standard errors are taken as if there were so many, as they grow with the texts.
USUAL_TEXTS = 5000
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PASSES = 4
BATCH = 32
RATE = 0.5
#: Embeddings learn more slowly, as they start from counts.
EMBEDDING_RATE = 0.05
#: From this score on, a text counts as toxic.
THRESHOLD = 0.3
#: Toxic texts that a language needs for a threshold of its own.
LEAST_TOXIC = 20
#: Text bytes that are scored at a time.
SLICE = 1 << 20
#: Steps in a strength of 1 that thresholds tell apart.
STEPS = 1000


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code for each word of letters, and where each text's codes begin (and the last end)."""
    words = Words(texts, FOLDED)
    return (words.hashes >> np.uint64(32)).astype(np.uint32), words.first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    #: By slot the row of its embedding (0: none), and by row the tag of the word it belongs to.
    rows: np.ndarray
    tags: np.ndarray
    embeddings: np.ndarray
    #: By width, the filters over that many neighbouring embeddings.
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float

    @classmethod
    def new(cls, codes: np.ndarray, lean: np.ndarray, seed: int = 1) -> Network:
        """An untrained network that knows the given words; of words that share a slot, the first.

        An embedding begins with how much the word leans towards toxic texts, and is random else.
        """
        slots, first = np.unique(codes & np.uint32((1 << SLOT_BITS) - 1), return_index=True)
        rows = np.zeros(1 << SLOT_BITS, np.int32)
        rows[slots] = np.arange(1, len(slots) + 1)
        random = np.random.default_rng(seed)
        embeddings = random.normal(0, 0.01, (len(slots) + 1, SIZE)).astype(np.float32)
        embeddings[1:, 0] = lean[first]
        embeddings[0] = 0
        filters = [random.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        tags = np.concatenate([[0], codes[first] >> np.uint32(SLOT_BITS)]).astype(np.uint16)
        return cls(rows, tags, embeddings, filters, random.normal(0, 0.5, FILTERS * len(WIDTHS)).astype(np.float32), 0.0)

    def known(self, codes: np.ndarray) -> np.ndarray:
        """The embedding's row for each word, 0 for unknown ones."""
        rows = self.rows[codes & np.uint32((1 << SLOT_BITS) - 1)]
        return np.where(self.tags[rows] == codes >> np.uint32(SLOT_BITS), rows, 0)

    def padded(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with blanks behind each text, so that no filter sees two texts, and where texts begin and end."""
        gap = max(WIDTHS)
        texts = np.arange(len(bounds) - 1)
        spread = np.zeros(len(rows) + gap * len(texts), rows.dtype)
        spread[np.arange(len(rows)) + gap * np.repeat(texts, np.diff(bounds))] = rows
        begins = bounds[:-1] + gap * texts
        return spread, np.stack([begins, begins + np.diff(bounds) + 1], 1).ravel()

    def responses(self, inputs: np.ndarray) -> np.ndarray:
        """Of every filter at every place."""
        out = np.zeros((len(inputs), FILTERS * len(WIDTHS)), np.float32)
        for i, width in enumerate(WIDTHS):
            for k in range(width):
                out[: len(inputs) - k, i * FILTERS : (i + 1) * FILTERS] += inputs[k:] @ self.filters[i][k]
        return out

    def logits(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How toxic each text is; a text without words has the strength of a blank."""
        if len(bounds) == 1:
            return np.zeros(0)
        rows, edges = self.padded(self.known(codes), bounds)
        return np.maximum.reduceat(self.responses(self.embeddings[rows]), edges)[::2] @ self.weights + self.bias

    def learn(self, rows: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        """One step down the gradient of the log loss for a few texts."""
        rows, edges = self.padded(rows, bounds)
        found = self.responses(self.embeddings[rows])
        # A filter learns only where it responds most.
        places = np.stack([begin + found[begin:end].argmax(0) for begin, end in edges.reshape(-1, 2)])
        strongest = np.take_along_axis(found, places, 0)
        off = (sigmoid(strongest @ self.weights + self.bias) - wanted) / len(wanted)
        steps = (rate * off[:, None] * self.weights).astype(np.float32)
        self.weights -= rate * (off @ strongest).astype(np.float32)
        self.bias -= rate * float(off.sum())
        for i, width in enumerate(WIDTHS):
            mine = slice(i * FILTERS, (i + 1) * FILTERS)
            for k in range(width):
                at = rows[places[:, mine] + k]
                inputs = self.embeddings[at]
                change = EMBEDDING_RATE / RATE * steps[:, mine, None] * self.filters[i][k].T
                self.filters[i][k] -= np.einsum("tfs,tf->sf", inputs, steps[:, mine])
                np.subtract.at(self.embeddings, at[at > 0], change[at > 0])

    def read(self, rows: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, done: int) -> None:
        """One pass over texts, after ``done`` others; every text is learnt from, and both labels weigh the same."""
        random = np.random.default_rng(done)
        by_label = [random.permutation(np.flatnonzero(wanted == label)) for label in (0, 1)]
        if not all(map(len, by_label)):
            return
        half = BATCH // 2
        steps = -(-max(map(len, by_label)) // half)
        for step in range(steps):
            picked = np.concatenate([each.take(np.arange(step * half, (step + 1) * half), mode="wrap") for each in by_label])
            texts = [rows[bounds[i] : bounds[i + 1]] for i in picked]
            self.learn(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), wanted[picked], RATE * (1 - (done + step / steps) / PASSES))

    def learnt(self) -> np.ndarray:
        """All that training changes, in rows of SIZE numbers: embeddings first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.weights, [self.bias]]).astype(np.float32)
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])

    def having(self, learnt: np.ndarray) -> Network:
        """The same network after other training."""
        rest = learnt[len(self.embeddings) :].ravel()
        ends = np.cumsum([f.size for f in self.filters] + [len(self.weights)])
        *filters, weights, bias = np.split(rest.copy(), ends)
        filters = [part.reshape(f.shape) for part, f in zip(filters, self.filters, strict=True)]
        return replace(self, embeddings=learnt[: len(self.embeddings)].copy(), filters=filters, weights=weights, bias=float(bias[0]))


def best_cut(strengths: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall (F1), halfway between its neighbours.

    ``strengths`` are all different; ``texts`` have each of them, of which ``toxic`` are labelled 1.
    """
    order = np.argsort(-strengths)
    ranked, hits = strengths[order], np.cumsum(toxic[order])
    at = int((2 * hits / (np.cumsum(texts[order]) + toxic.sum())).argmax())
    return float(ranked[at] + ranked[at + 1]) / 2 if at + 1 < len(ranked) else float(ranked[at]) - 1


@dataclass
class ToxicityModel:
    #: None if there was nothing to learn from.
    network: Network | None
    languages: LanguageModel
    #: The strength from which on a text of each language counts as toxic.
    cuts: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        strengths = self.network.logits(*word_codes(texts)) - self.cuts[self.languages.rates(texts).argmax(1)]
        return sigmoid(strengths + np.log(THRESHOLD / (1 - THRESHOLD)))


@dataclass
class Chunk:
    """Labelled texts that are learnt together."""

    codes: np.ndarray
    bounds: np.ndarray
    wanted: np.ndarray
    languages: np.ndarray

    SCHEMA = "codes binary, words binary, label binary, language binary"

    @classmethod
    def all_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for row in range(len(batch)):
                codes, words, label, language = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in enumerate((np.uint32, np.int64, np.int8, np.int32)))
                yield cls(codes, np.concatenate([[0], np.cumsum(words)]), label.astype(float), language)


def dealt(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> DataFrame:
    """All labelled texts as word codes, with the language each is in; a row holds many texts, dealt by id.

    Texts are encoded where they are read, so only the codes of labelled ones move. A bit table of the
    labelled ids keeps most other texts from being encoded; the rest goes when texts and labels meet.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(1, round(labels.count() / CHUNK_TEXTS), -(-size // CHUNK_BYTES))
    labels = labels.select(F.col("id").try_cast(docs.schema["id"].dataType).alias("id"), "label")
    key = F.xxhash64("id")
    shared = spark.sparkContext.broadcast((languages, marks(labels.select(key.alias("key")), "key")))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, labelled = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(marked(labelled, batch.column("key").to_numpy().view(np.uint64))))
            for part in slices(batch, "text", SLICE):
                codes, bounds = word_codes(part.column("text"))
                each = pa.array([codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                language = languages.rates(part.column("text")).argmax(1).astype(np.int32)
                yield pa.record_batch([part.column("chunk"), part.column("id"), pa.array(language), each], ["chunk", "id", "language", "codes"])

    def together(texts: pa.Table, labels: pa.Table) -> pa.Table:
        names = ["codes", "words", "label", "language"]
        if not len(texts) or not len(labels):
            return pa.table([pa.array([], pa.binary())] * len(names), names)
        texts = texts.select(["id", "language", "codes"]).join(labels.select(["id", "label"]), "id", join_type="inner", use_threads=False)
        texts = texts.sort_by([("id", "ascending"), ("label", "ascending")])
        codes = texts["codes"].to_pylist()
        columns = [b"".join(codes), np.array([len(c) // 4 for c in codes], np.int64).tobytes(),
                   texts["label"].to_numpy().astype(np.int8).tobytes(), texts["language"].to_numpy().astype(np.int32).tobytes()]
        return pa.table([pa.array([c] if len(texts) else [], pa.binary()) for c in columns], names)

    chunk, name = F.pmod(key, F.lit(number)).cast("int").alias("chunk"), F.col("id").cast("string").alias("id")
    texts = docs.where("id is not null and text is not null").select(chunk, key.alias("key"), name, "text")
    texts = texts.mapInArrow(encoded, "chunk int, id string, language int, codes binary")
    labels = labels.where("id is not null").select(chunk, name, "label")
    return texts.groupBy("chunk").cogroup(labels.groupBy("chunk")).applyInArrow(together, Chunk.SCHEMA)


def untrained(texts: DataFrame) -> Network | None:
    """A network that knows the words of all labelled texts; None without texts of both labels."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.all_of(batches):
            text = np.repeat(np.arange(len(chunk.wanted), dtype=np.uint64), np.diff(chunk.bounds))
            pairs = distinct(text << np.uint64(32) | chunk.codes)  # a word counts once for each text
            codes, which = np.unique(pairs & np.uint64(0xFFFFFFFF), return_inverse=True)
            toxic = np.bincount(which, chunk.wanted[pairs >> np.uint64(32)], len(codes)).astype(np.int64)
            # The number of all texts is kept as that of a word beyond all codes.
            codes = np.append(codes.astype(np.int64), 1 << 32)
            n = np.append(np.bincount(which, minlength=len(codes) - 1), len(chunk.wanted))
            yield pa.record_batch([codes, n, np.append(toxic, int(chunk.wanted.sum()))], ["code", "n", "toxic"])

    words = texts.mapInArrow(counted, "code long, n long, toxic long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # Of words that share a slot, the most common one; the slots bound what is collected.
    slot = F.when(F.col("code") < 1 << 32, F.col("code") % (1 << SLOT_BITS)).otherwise(-1)
    known = words.where((F.col("n") >= LEAST_TEXTS) | (F.col("code") == 1 << 32)).groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "code", "toxic")).alias("word"))
    found = known.select("word.*").toArrow().sort_by("code")
    code, n, toxic = (found[c].to_numpy() for c in ("code", "n", "toxic"))
    if not len(code) or not 0 < toxic[-1] < n[-1]:
        return None
    # Distance of the toxic share among a word's texts from that of all, in standard errors.
    usual = toxic[-1] / n[-1]
    lean = (toxic - n * usual) / np.sqrt(n * usual * (1 - usual)) / SURE * min(1, np.sqrt(USUAL_TEXTS / n[-1]))
    return Network.new(code[:-1].astype(np.uint32), lean[:-1])


def trained(network: Network, texts: DataFrame) -> Network:
    """The network after PASSES passes over all labelled texts."""
    columns = [f"p{i}" for i in range(SIZE)]
    for done in range(PASSES):
        shared = texts.sparkSession.sparkContext.broadcast(network)

        def taught(batches: Iterator[pa.RecordBatch], shared=shared, done=done) -> Iterator[pa.RecordBatch]:
            before = shared.value.learnt()
            for chunk in Chunk.all_of(batches):
                copy = shared.value.having(before)
                copy.read(copy.known(chunk.codes), chunk.bounds, chunk.wanted, done)
                after = copy.learnt()
                at = np.flatnonzero((after != before).any(1))
                yield pa.record_batch([at, *np.ascontiguousarray(after[at].T)], ["at", *columns])

        # Most words are in few texts, so a word's embedding is averaged over the copies that changed it.
        changed = texts.mapInArrow(taught, "at long, " + ", ".join(f"{c} float" for c in columns))
        table = changed.groupBy("at").agg(*[F.avg(c).alias(c) for c in columns]).toArrow()
        learnt = network.learnt()
        learnt[table["at"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], 1)
        network = network.having(learnt)
        shared.unpersist()
    return network


def thresholds(network: Network, texts: DataFrame, languages: int) -> np.ndarray:
    """By language, the strength from which on a text counts as toxic, from all labelled texts.

    A language with few toxic texts gets the threshold of all texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.all_of(batches):
            # In parts, so that the responses of a few texts are held at a time.
            cuts = [0, *np.flatnonzero(np.diff(chunk.bounds[:-1] // (SLICE // 4))) + 1, len(chunk.wanted)]
            strengths = [shared.value.logits(chunk.codes[chunk.bounds[a] : chunk.bounds[b]], chunk.bounds[a : b + 1] - chunk.bounds[a])
                         for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            step = np.round(np.clip(np.concatenate(strengths), -30, 30) * STEPS).astype(np.int64)
            yield pa.record_batch([chunk.languages, step, chunk.wanted.astype(np.int64)], ["language", "step", "toxic"])

    found = texts.mapInArrow(measured, "language int, step long, toxic long")
    table = found.groupBy("language", "step").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    language, step, n, toxic = (table[c].to_numpy() for c in ("language", "step", "n", "toxic"))
    every, which = np.unique(step, return_inverse=True)
    cuts = np.full(languages, best_cut(every / STEPS, np.bincount(which, n), np.bincount(which, toxic)))
    for i in range(languages):
        mine = language == i
        if toxic[mine].sum() >= LEAST_TOXIC:
            cuts[i] = best_cut(step[mine] / STEPS, n[mine], toxic[mine])
    return cuts


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        lang_col: str = "lang") -> ToxicityModel:
    """Learns from all documents that ``labels`` marks with 0 or 1, and to tell languages from those with a language.

    Rows without an id, text or label are left out. Without texts of both labels, every text scores 0.
    """
    languages = fit_languages(docs, text_col, lang_col)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    texts = written(dealt(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), known, languages), "labelled_texts")
    network = untrained(texts)
    if network is None:
        return ToxicityModel(None, languages, np.zeros(len(languages.languages)))
    network = trained(network, texts)
    return ToxicityModel(network, languages, thresholds(network, texts, len(languages.languages)))


def toxicity(text: Column, df: DataFrame, model: ToxicityModel) -> Column:
    """The score of each text of ``df``, from 0 to 1, from the whole text alone; THRESHOLD or more is toxic.

    A null text counts as an empty one, which scores like a text of unknown words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = slices(pa.record_batch([texts], ["text"]), "text", SLICE)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(p.column(0)) for p in parts)]))

    return scored(text)
