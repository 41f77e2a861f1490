"""The corpus operations applied to the tables of a data folder, with compact digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm import (
    divergence,
    fingerprints,
    importance,
    language,
    licenses,
    mixing,
    pieces,
    quality,
    repeats,
    secrets,
    similar,
    toxicity,
    warc,
)
from sheetflow.llm.work import written
from sheetflow.operators.index import with_dense_index
from sheetflow.session import new_work_dir

#: The piece model's file in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text that they give back, each as a digest."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = documents(spark, sf_dir).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out of learning."""
    docs = documents(spark, sf_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(F.col("text"), docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    plan = mixing.mix_plan(documents(spark, sf_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All web pages written as archives and read back, one row for each record."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet")), path)
    read = warc.read_archives(spark, path)
    # A damaged record must not pass as a page.
    sound = F.when(F.col("problem").isNull(), F.col("record_id")).otherwise(F.raise_error(F.col("problem")))
    return read.select(
        sound.cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the described ones, and all places."""
    found = documents(spark, sf_dir).select("doc_id", secrets.secret_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    described = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select(
        "doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.listed(described), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"))


def neighbours(docs: DataFrame) -> DataFrame:
    """For each ``doc_id``, which document it follows (``before``) and half its length (``fills``).

    Found from ids and lengths alone; the first document follows the last.
    """
    places = with_dense_index(docs.select("doc_id", F.length("text").alias("n_chars")), ["doc_id"], "place")
    places = written(places, "places")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    next_place = F.col("place") + 1
    before = places.select(
        F.when(next_place < places.count(), next_place).otherwise(0).alias("place"), F.col("doc_id").alias("before"), half.alias("fills"))
    return written(places.select("place", "doc_id").join(before, "place").drop("place"), "neighbours")


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half is the next document's beginning."""
    docs = documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = docs.join(neighbours(docs), "doc_id").select(
        F.col("before").alias("doc_id"), F.substr("text", F.lit(1), F.col("fills")).alias("head"),
        fingerprints.sketch(F.col("text")).alias("next"))
    pairs = docs.join(follows, "doc_id")
    kept = F.length("text") - F.floor(F.length("text") / 2).cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.substr("text", F.lit(1), kept), "head"))
    sketches = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch(F.col("text")).alias("own"), fingerprints.sketch(F.col("edited")).alias("changed"), "next")
    own = F.col("own")
    return sketches.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.printed(own).alias("fingerprint"),
        fingerprints.printed(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("changed")).alias("near_edited"), fingerprints.likeness(own, F.col("next")).alias("near_next"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the plain limits and lie near their language and source."""
    found = quality.verdicts(quality.statistics(documents(spark, sf_dir)))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has, and which documents those are."""
    cleaned = repeats.without_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "text", F.col("_removed").alias("removed"), F.col("_first_in").alias("first_in"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of similar ones and its number of links."""
    return similar.similar_groups(documents(spark, sf_dir))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document has a known license or notice."""
    return licenses.license_matches(documents(spark, sf_dir))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and which tenth a draw by that likeness takes."""
    plan = importance.resampling_plan(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return plan.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set them apart."""
    return divergence.audit(documents(spark, sf_dir))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them, chosen by id, is held out of learning."""
    docs = documents(spark, sf_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = toxicity.fit(docs.where(~F.col("held_out")), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
