"""Quality rules: plain limits, and documents whose statistics lie far from their group's.

A group is a language and source. Its centre and spread come from the half of its documents that lie
closest together (minimum covariance determinant), so junk doesn't widen the limits that should catch
it. From a start at the medians, each step measures all documents by Mahalanobis distance and
estimates again from the nearest, until the estimates stand still. Small groups lean on the estimates over all documents. Everything
is SQL: per-group sums, and a Cholesky factor written out as columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.mixing import WORD
from sheetflow.llm.work import written

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.5
#: Estimates stand still when none moves by more than this part of a spread; approximate percentiles may keep them
#: from it, so there are MOST_STEPS at most.
STILL, MOST_STEPS = 0.02, 20
#: How many documents the estimates over all documents count as in each group.
PRIOR = 50
#: The squared distance beyond which a document is rejected.
FARTHEST = 40.0
#: Transformed statistics, and for each a spread below which differences mean nothing.
FEATURES = {"word_length": 0.08, "symbols": 0.05, "repeated_lines": 0.15, "repeated_words": 0.12, "capitals": 0.06}
#: Median of the chi-square distribution with as many degrees of freedom as there are features.
CHI_SQUARE_MEDIAN = 4.35


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of each text: ``doc_id, group, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_lines``.

    A null text has no words. A line repeated is one that holds a word and equals an earlier line.
    Repeated words lie in runs of WINDOW_WORDS words that the text has more than once.
    """
    group = F.concat_ws("\n", *(F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for g in groups))
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(F.col(id_col).alias("doc_id"), group.alias("group"), text.alias("text"))
    df = df.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD))))
    df = df.select(
        "doc_id", "group", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _length_without(F.col("text"), f"[^{SYMBOLS}]+").cast("long").alias("n_symbols"),
        _length_without(F.col("text"), r"\P{Lu}+").cast("long").alias("n_capitals"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW_WORDS + 1, F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get("hashes", i + k) for k in range(1, WINDOW_WORDS))))
    df = df.withColumn("runs", runs).drop("hashes")
    # Only texts with a repeated run are looked at closer: equal runs stand side by side when sorted.
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    same = lambda run, i: F.get("placed", i)["hash"].eqNullSafe(run["hash"])
    twice = F.filter("placed", lambda run, i: same(run, i - 1) | same(run, i + 1))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda run: run["at"]))).drop("placed")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["words"] + at + WINDOW_WORDS - F.greatest(at, s["end"])).alias("words"), (at + WINDOW_WORDS).alias("end")),
        lambda s: s["words"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def _features() -> list[Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return [
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))),
        F.sqrt(share("n_symbols", "word_chars")),
        F.sqrt(share("n_dup_lines", "n_lines")),
        F.sqrt(share("n_repeat_words", "n_words")),
        share("n_capitals", "word_chars"),
    ]


def _with_factor(moments: DataFrame) -> DataFrame:
    """``group``, means ``m0..`` and the Cholesky factor ``l00, l10, ..`` from a group's ``n`` and sums.

    The window sees one row for each group.
    """
    all_of = lambda name: F.sum(name).over(Window.partitionBy())
    mean = lambda name: (F.col(name) + PRIOR * all_of(name) / all_of("n")) / (F.col("n") + PRIOR)
    df = moments.select("group", *(mean(c).alias("m" + c[1:]) for c in moments.columns if c[0] in "sp"))
    for i, least in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = F.col(f"m{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") + (least**2 if i == j else 0)
            rest = reduce(lambda x, k, i=i, j=j: x - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), rest)
            df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}"))
    return written(df.select("group", *(c for c in df.columns if c[0] == "l" or len(c) == 2 and c[0] == "m")), "quality_estimates")


def _with_distance(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``, squared, of each point from its group's centre."""
    df = points.join(estimates, "group")
    for i in range(len(FEATURES)):
        off = reduce(lambda x, j, i=i: x - F.col(f"l{i}{j}") * F.col(f"z{j}"), range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        df = df.withColumn(f"z{i}", off / F.col(f"l{i}{i}"))
    total = reduce(lambda a, b: a + b, (F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))))
    return df.select(*points.columns, total.alias("distance"))


def _moments(points: DataFrame) -> DataFrame:
    size = range(len(FEATURES))
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in size]
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in size for j in range(i + 1)]
    return points.groupBy("group").agg(F.count("*").alias("n"), *sums, *products)


def _moved(before: DataFrame, after: DataFrame) -> float:
    """By how much of a spread the estimates differ at most."""
    pairs = before.alias("old").join(after.alias("new"), "group")
    changes = [F.abs(F.col(f"new.{c}") - F.col(f"old.{c}")) / F.col(f"old.l{c[1]}{c[1]}") for c in after.columns if c != "group"]
    return pairs.agg(F.max(F.greatest(*changes))).first()[0] or 0.0


def verdicts(stats: DataFrame) -> DataFrame:
    """``statistics`` with ``base_failed``, ``distance`` and ``kept``.

    Texts that fail the plain limits are never kept and don't take part in the estimates. Equal
    statistics get equal verdicts. A table without any text that passes the limits keeps none.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    points = written(stats.select("*", failed.alias("base_failed"), *(f.alias(f"x{i}") for i, f in enumerate(_features()))), "quality_points")
    sound = points.where("not base_failed").select("group", *(f"x{i}" for i in range(len(FEATURES))))

    # The start: medians as centres and median absolute deviations as spreads, put as sums of a group.
    size = range(len(FEATURES))
    centres = sound.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"c{i}") for i in size))
    centres = written(centres, "quality_centres")
    spreads = sound.join(centres, "group").groupBy("group").agg(*(
        (1.4826 * F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"c{i}")), 0.5, 1000)).alias(f"d{i}") for i in size))
    start = [(F.col("n") * F.col(f"c{i}")).alias(f"s{i}") for i in size]
    start += [(F.col("n") * (F.col(f"c{i}") * F.col(f"c{j}") + (F.col(f"d{i}") * F.col(f"d{i}") if i == j else 0))).alias(f"p{i}{j}")
              for i in size for j in range(i + 1)]
    estimates = _with_factor(centres.join(spreads, "group").select("group", "n", *start))
    for _ in range(MOST_STEPS):
        measured = _with_distance(sound, estimates)
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        before, estimates = estimates, _with_factor(_moments(measured.join(limits, "group").where("distance <= limit")))
        if _moved(before, estimates) <= STILL:
            break

    # The core's spread is less than the whole group's; half of the distances should lie below the median of chi-square.
    typical = _with_distance(sound, estimates).groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
    typical = typical.select("group", F.greatest(F.col("median") / CHI_SQUARE_MEDIAN, F.lit(1.0)).alias("scale"))
    passed = _with_distance(points.where("not base_failed"), estimates).join(typical, "group").withColumn("distance", F.col("distance") / F.col("scale"))
    whole = passed.select(*points.columns, "distance").unionByName(points.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return whole.withColumn("kept", F.coalesce(F.col("distance") <= FARTHEST, F.lit(False))).drop(*(f"x{i}" for i in range(len(FEATURES))))
