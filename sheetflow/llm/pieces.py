"""SentencePiece encoding with a prefix table, and decoding, as Arrow functions for DataFrames.

A merge-type (BPE) model splits a text by joining neighbouring pieces, best score first. Every
prefix of a text has exactly one piece that can come last in its encoding. So one pass from left to
right suffices: at each position an automaton names the vocabulary pieces that end there, and the
right one is the piece that may follow the last piece of the prefix before it. Two pieces may stand
side by side if merging their joined text alone gives just these two. The table then yields the
ids when it is read backwards. The time is linear in the text, however long a text without blanks is.

If no piece has a blank or a line end after another character, merges never cross these places. Texts
are cut there first, and the encodings of short parts are remembered.
"""

from __future__ import annotations

import itertools
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
#: Parts up to this length are remembered between texts, and so many of them at most.
REMEMBERED_CHARS = 40
REMEMBERED_PARTS = 800_000


class PieceEncoder(dict):
    """Encodes normalized text; as a dictionary it holds the packed ids of parts seen before."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.library = library
        size = self.library.get_piece_size()
        special = {i for i in range(size)
                   if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(self.library.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces, which unknown characters need")
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.endings = ahocorasick.Automaton()
        for piece in self.ids:  # with each piece, what has been learnt about pieces before it
            self.endings.add_word(piece, (len(piece), piece, {}))
        self.endings.make_automaton()
        # Merges never cross a place between two characters that no piece has side by side.
        self.neighbours = {pair for piece in self.ids for pair in itertools.pairwise(piece)}
        separable = not any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids)
        self.parts = re.compile(f"{BLANK}++[^{BLANK}\n]*+|[^{BLANK}\n]++|\n" if separable else "(?s).+")

    def merged(self, text: str) -> list[str]:
        """Plain merging, for texts as short as two pieces."""
        parts, score, none = list(text), self.scores.get, -np.inf
        scores = [score(a + b, none) for a, b in itertools.pairwise(parts)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in (at - 1, at):
                if 0 <= i < len(scores):
                    scores[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def compatible(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or stand first if that is empty."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def encode_part(self, text: str) -> list[int]:
        """The ids of a text whose characters are all pieces."""
        last: list = ["", *[None] * len(text)]  # the last piece of each prefix
        for end, (size, piece, fits) in self.endings.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - size]
                fit = fits.get(before)
                if fit is None:
                    fit = fits[before] = self.compatible(before, piece)
                if fit:
                    last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            ids.append(self.ids[piece])
            at -= len(piece)
        return ids[::-1]

    def __missing__(self, part: str) -> bytes:
        cuts = [i for i, pair in enumerate(itertools.pairwise(part), 1) if pair not in self.neighbours]
        if cuts:
            packed = b"".join([self[part[a:b]] for a, b in itertools.pairwise([0, *cuts, len(part)])])
        elif len(part) == 1 and part not in self.ids:  # written as bytes, which nothing merges with
            packed = array("i", [self.byte_ids[b] for b in part.encode()]).tobytes()
        else:
            packed = array("i", self.encode_part(part)).tobytes()
        if len(part) <= REMEMBERED_CHARS:
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as 32-bit integers."""
        if len(self) > REMEMBERED_PARTS:  # the older half goes, so that memory stays bounded
            for part in list(itertools.islice(self, REMEMBERED_PARTS // 2)):
                del self[part]
        return b"".join(map(self.__getitem__, self.parts.findall(self.library.normalize(text))))


@lru_cache(maxsize=1)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The loaded model, once for each Python worker."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker and model."""
    return PieceEncoder(processor(model))


def encode(text: Column, model_file: str) -> Column:
    """The piece ids of each text as ``array<int>``, without begin or end ids.

    A null text counts as empty and gives an empty array. The model is read once, where the query
    is built, and travels with it, so executors need no copy of the file.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        own = encoder(model)
        packed = [own.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return piece_ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each array of piece ids; null or empty arrays give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        library = processor(model)
        # Only one text's ids are Python objects at a time.
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False))])
        flat = arrays.flatten().to_numpy()
        return pa.array([library.decode(flat[a:b].tolist()) if a < b else "" for a, b in itertools.pairwise(ends.tolist())], pa.string())

    return text_of(ids)
