"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source gets a word budget. A document's hash places it on a line from 0 to 1, and a source
takes the documents below a threshold. Word sums by source and hash bucket show in which bucket the
budget ends; only that bucket is summed again in finer buckets. A source whose budget exceeds its
size takes all documents once or more and those below the threshold once again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.work import written

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets in each of the two histograms of a source.
BUCKETS = 1024
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(doc_id: Column, seed: int) -> Column:
    """A document's place among BUCKETS ** 2 fine buckets; the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(BUCKETS * BUCKETS))


def source_key(source: Column) -> Column:
    """A source as text that is never null and sorts by code point, a null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_budgets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``key, source_size, target`` from rows of ``key, size``.

    All words together are shared out by weight. No target exceeds MOST_REPEATS times the source's
    size; what that cuts off goes to the others by weight. With targets ``min(most, level * weight)``
    the sources stop at their limit in the order of ``most / weight``, so running sums give the level.
    The windows here see one row for each source.
    """
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights))) + 1)
    ranked = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    ranked = ranked.withColumn("most", F.col("source_size") * MOST_REPEATS).withColumn("stops_at", F.col("most") / F.col("weight"))
    order, everywhere = Window.orderBy("stops_at", "key"), Window.partitionBy()
    stopped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everywhere) - stopped) / still)
    # The first source that stays below its limit shows the level that holds for it and all after it.
    below = F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "key", "level"))
    level = F.coalesce(F.min(below).over(everywhere)["level"], F.lit(0.0))
    return levels.select("key", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def _running(sums: DataFrame, bucket: str) -> DataFrame:
    """Adds ``upto``, the words of a source in this and all lower buckets."""
    order = Window.partitionBy("key").orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return sums.withColumn("upto", F.sum("size").over(order))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For each document, how many words it has and how often the mix takes it.

    Returns ``doc_id, source, size, source_size, target, copies``, one row for each row of ``docs``.
    A null or blank text has size 0 and adds nothing. A null source is a source of its own, the last.
    Rows with the same id, or with a null id, share a position and are taken alike. An empty table
    gives an empty plan.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), source_key(F.col(source_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"), position(F.col(id_col), seed).alias("position")), "mix_sizes")
    sizes = sizes.withColumn("bucket", F.floor(F.col("position") / BUCKETS))

    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = source_budgets(sizes, weights).withColumn("full", times)
    budgets = written(budgets.withColumn("rest", F.col("target") - F.col("full") * F.col("source_size")), "mix_budgets")

    coarse = _running(sizes.groupBy("key", "bucket").agg(F.sum("size").alias("size")), "bucket").join(budgets, "key")
    below = F.col("upto") - F.col("size")
    edge = coarse.where((below <= F.col("rest")) & (F.col("rest") < F.col("upto"))).select(
        "key", "bucket", "rest", below.alias("below"))
    edge = written(edge, "mix_edges")

    fine = sizes.join(edge, ["key", "bucket"]).groupBy("key", "position").agg(F.sum("size").alias("size"))
    fine = _running(fine, "position").join(edge, "key")
    # The threshold follows the fine bucket that comes nearest to the budget, or precedes them all.
    off = F.abs(F.col("below") + F.col("upto") - F.col("rest"))
    ends = fine.groupBy("key").agg(
        F.min(F.struct(off.alias("off"), (F.col("position") + 1).alias("end"))).alias("best"),
        F.min(F.struct((F.col("rest") - F.col("below")).alias("off"), (F.col("bucket") * BUCKETS).alias("end"))).alias("none"))
    ends = ends.select("key", F.least("best", "none")["end"].alias("threshold"))

    plan = written(budgets.join(ends, "key", "left").drop("rest"), "mix_thresholds")
    again = F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)
    return sizes.join(plan, "key").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("full") + again).cast("int").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows and columns of ``docs``, each as often as its plan says."""
    plan = mix_plan(docs, weights, seed, id_col, text_col, source_col)
    # Rows with one id and source are taken alike, so one row for each pair says it all.
    taken = plan.where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    taken = taken.select(F.struct("*").alias("_taken"))
    same = docs[id_col].eqNullSafe(F.col("_taken.doc_id")) & docs[source_col].eqNullSafe(F.col("_taken.source"))
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("_taken.copies"))).alias("_repeat")
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], repeats).drop("_repeat")
