"""The two left-join flavours.

How a side is moved is left to Catalyst and adaptive execution: a sort-merge
join that splits skewed keys, or a broadcast once a side has proved small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    null_safe: bool = False,
    drop: str | None = None,
) -> DataFrame:
    """``left ⟕ right`` on ``left_key = right_key``; unmatched left rows stay once.

    With ``null_safe`` a NULL key matches a NULL key (pandas ``merge``
    semantics); otherwise NULL matches nothing. ``drop`` names the key column
    to remove afterwards (``'left'`` or ``'right'``).
    """
    l, r = left.alias("_l"), right.alias("_r")
    lk, rk = F.col(f"_l.{left_key}"), F.col(f"_r.{right_key}")
    cond = lk.eqNullSafe(rk) if null_safe else lk == rk
    joined = l.join(r, cond, "left")
    keep = [F.col(f"_l.{c}") for c in left.columns if not (drop == "left" and c == left_key)]
    keep += [F.col(f"_r.{c}") for c in right.columns if not (drop == "right" and c == right_key)]
    return joined.select(*keep)
