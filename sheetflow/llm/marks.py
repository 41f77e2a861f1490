"""Sets of 64-bit keys as bit tables of a fixed size, small enough for every task.

A table holds a bit for every key, so a key without its bit is surely not in the set. Keys may share
bits: what a table lets through needs an exact look later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def marks(keys: DataFrame, key: str) -> np.ndarray:
    """The table of all keys in a column. The bits are set by Spark, a 64-bit word for each row."""
    at = F.pmod(key, F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    words = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS >> 6, np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint64)
    return table


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned) may be in the set."""
    at = keys % np.uint64(BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
