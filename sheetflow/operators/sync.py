"""Keyed sync of a source frame into a target table, computed as set operations.

The target is any DataFrame (a published table, a JDBC read); the result is
the new table content plus a change report. Nothing is applied row by row:

* stale keys   - target keys absent from the source (left anti join)
* delete       - target rows whose key is still in the source (left semi join)
* upsert       - full outer join on the key: source values for every declared
                 column where the key is in the source (NULLs included), the
                 target's values elsewhere and for columns outside the definition
* change set   - the same full outer join, tagged insert/update/unchanged/delete

A source with several rows for one key is first resolved to one row per key,
so the join never multiplies target rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.operators.latest import one_per_key


def stale_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target keys that the source no longer has (exact equality; NULL keys never match)."""
    return target.select(*keys).join(source.select(*keys).distinct(), keys, "left_anti")


def delete_stale(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """The target rows whose key is still in the source; all columns unchanged."""
    return target.join(source.select(*keys).distinct(), keys, "left_semi")


def resolve_source(source: DataFrame, keys: list[str], seq: str | None = None) -> DataFrame:
    """One source row per key: the last by ``seq`` when given, else a fixed pick by value."""
    if seq is not None:
        from sheetflow.operators.latest import last_per_key

        return last_per_key(source, keys, [seq], [c for c in source.columns if c != seq])
    return one_per_key(source, keys)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], declared: list[str]) -> DataFrame:
    """Insert new keys and overwrite ``declared`` columns of existing keys; delete nothing.

    Target columns outside ``declared`` keep their value on update and are
    NULL for inserted keys. ``source`` must already hold one row per key.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in declared if c not in keys],
                      F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in declared:
            out.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    missing = [c for c in declared if c not in target.columns and c not in keys]
    out += [F.col(f"_s_{c}").alias(c) for c in missing]
    return j.select(*out)


def change_set(target: DataFrame, source: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """``keys..., action`` for every key of either side.

    ``insert`` (source only), ``delete`` (target only), ``unchanged`` (equal
    in every ``compare`` column, NULLs equal) or ``update``. ``source`` must
    hold one row per key.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare], F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in compare], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    action = (
        F.when(F.col("_in_t").isNull(), F.lit("insert"))
        .when(F.col("_in_s").isNull(), F.lit("delete"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select(*keys, action.alias("action"))


def sync(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    declared: list[str],
    allow_delete_all: bool = False,
    source_unique: bool = False,
) -> tuple[DataFrame, dict]:
    """Mirror ``source`` into ``target``: delete vanished keys, then upsert every source row.

    Returns the new table content and ``{'deleted', 'upserted'}`` counts
    (``upserted`` counts source rows, repeats included). Raises, changing
    nothing, on a NULL source key or on an empty source unless
    ``allow_delete_all``. ``source_unique`` skips resolving repeated keys
    when the source is known to hold one row per key.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    checked = source.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_key).alias("null_keys")).first()
    if checked["rows"] == 0 and not allow_delete_all:
        raise ValueError("empty source would delete every target row; pass allow_delete_all=True")
    if checked["null_keys"]:
        raise ValueError(f"source has a NULL in key {keys}; nothing was applied")
    declared_source = source.select(*declared)
    resolved = declared_source if source_unique else resolve_source(declared_source, keys)
    # The rows that stay have a source row each, which brings all declared columns, so the target only
    # adds its other columns.
    others = [c for c in target.columns if c not in keys and c not in declared]
    joined = resolved.join(target.select(*keys, *others), keys, "left")
    new_table = joined.select(*target.columns, *[c for c in declared if c not in target.columns])
    counts = {
        "deleted": stale_keys(target, resolved, keys).count(),
        "upserted": checked["rows"],
    }
    return new_table, counts
