"""Table definitions and the rules Spark does not enforce for us.

A Parquet table stores NULLs in a NOT NULL column, a ``varchar(n)`` cast
checks nothing and Spark has no primary keys, so the jobs check a declared
definition themselves before publishing: required columns, a text length
limit, convertible numbers and unique keys. Every check is one aggregate or
one projection over the data; offending rows are returned, not collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.functions.casts import decimal_from_text, int_from_text


@dataclass(frozen=True)
class ColumnDef:
    name: str
    type: str = "string"  # 'string', 'int', 'bigint' or 'decimal(p,s)'
    nullable: bool = True
    max_length: int | None = None  # characters, for text columns


@dataclass(frozen=True)
class TableDefinition:
    name: str
    columns: tuple[ColumnDef, ...]
    primary_key: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limited(self) -> list[ColumnDef]:
        return [c for c in self.columns if c.max_length is not None]

    def spark_schema(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def convert(c: Column, type_name: str) -> Column:
    """The strict text conversion for a declared type (identity for text)."""
    t = type_name.lower()
    if t == "string":
        return c.cast("string")
    if t == "int":
        return int_from_text(c.cast("string"))
    if t.startswith("decimal"):
        p, s = t[t.index("(") + 1 : t.index(")")].split(",")
        return decimal_from_text(c.cast("string"), int(p), int(s))
    return c.cast("string").try_cast(t)


def conform(df: DataFrame, definition: TableDefinition, by: str = "name") -> DataFrame:
    """Shape ``df`` to ``definition``: declared columns only, in declared order and types.

    ``by='name'`` picks columns by name (a declared column missing from ``df``
    is all NULL, extra columns are dropped); ``by='position'`` binds the i-th
    column of ``df`` to the i-th declared column. Text converts by the strict
    rules of :mod:`sheetflow.functions.casts`; typed columns are cast safely.
    """
    if by == "position":
        if len(df.columns) != len(definition.columns):
            raise ValueError(
                f"{definition.name}: {len(df.columns)} columns cannot bind to {len(definition.columns)}"
            )
        df = df.toDF(*definition.names)
    present = set(df.columns)
    out = []
    for c in definition.columns:
        if c.name not in present:
            out.append(F.lit(None).cast(c.type).alias(c.name))
        elif dict(df.dtypes)[c.name] == "string" and c.type != "string":
            out.append(convert(F.col(c.name), c.type).alias(c.name))
        else:
            out.append(F.col(c.name).try_cast(c.type).alias(c.name))
    return df.select(*out)


def broken_rules(
    definition: TableDefinition,
    null_rule: str = "{col}_null",
    length_rule: str = "too_long",
    check_length: bool = True,
) -> Column:
    """Array of the publishing rules a row breaks, in declared order (empty if none).

    One entry per required column that is NULL, then ``length_rule`` once if
    any limited text column is longer than its limit (in characters).
    """
    parts = [F.when(F.col(c).isNull(), F.lit(null_rule.format(col=c))) for c in definition.required]
    if check_length and definition.limited:
        too_long = F.lit(False)
        for c in definition.limited:
            too_long = too_long | F.coalesce(F.length(c.name) > c.max_length, F.lit(False))
        parts.append(F.when(too_long, F.lit(length_rule)))
    if not parts:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*parts))


def split_valid(df: DataFrame, definition: TableDefinition, check_length: bool = True):
    """``(valid, rejected)``: rejected rows carry ``rules``, the array of broken rules."""
    tagged = df.withColumn("_rules", broken_rules(definition, check_length=check_length))
    valid = tagged.filter(F.size("_rules") == 0).drop("_rules")
    rejected = tagged.filter(F.size("_rules") > 0).withColumnRenamed("_rules", "rules")
    return valid, rejected


def violation_counts(
    df: DataFrame,
    table_name: str,
    definition: TableDefinition,
    number_sources: dict[str, str] | None = None,
) -> DataFrame:
    """``(table_name, column_name, rule, violations)`` for every rule broken at least once.

    Rules: ``not_null`` on required columns, ``max_length`` on text columns
    with a limit, ``bad_number`` where the source text (``number_sources``
    maps a typed column to its text column in ``df``) is present but its
    conversion is NULL. One aggregate pass; rows breaking several rules
    count under each.
    """
    checks = []
    for c in definition.required:
        checks.append((c, "not_null", F.col(c).isNull()))
    for c in definition.limited:
        checks.append((c.name, "max_length", F.length(c.name) > c.max_length))
    for typed, text in (number_sources or {}).items():
        checks.append((typed, "bad_number", F.col(text).isNotNull() & F.col(typed).isNull()))
    counted = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(checks)
        ]
    )
    return counted.select(F.explode(rows).alias("v")).select("v.*").filter("violations > 0")


def key_violations(df: DataFrame, keys: list[str], table_name: str | None = None) -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row counts.

    A partial (map-side) count per key, then one shuffle on the key, so a hot
    key costs one combined row per task, not one row per occurrence.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = counted.filter((F.col("rows") > 1) | null_key)
    if table_name is not None:
        bad = bad.select(F.lit(table_name).alias("table_name"), *keys, "rows")
    return bad


def withhold_repeated_keys(df: DataFrame, keys: list[str]):
    """``(kept, withheld)``: every row of a key value that occurs more than once is withheld."""
    repeated = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys)
    )
    kept = df.join(repeated, keys, "left_anti")
    withheld = df.join(repeated, keys, "left_semi")
    return kept, withheld
