"""The corpus pipeline: from raw documents to the piece ids of a deduplicated, mixed training set.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written before the next stage
reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm import language, mixing, pieces, secrets, similar
from sheetflow.llm.queries import PIECE_MODEL
from sheetflow.llm.work import written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language, fills in missing languages and corrects clearly wrong ones.

    Languages are learnt from the documents that name theirs. If none does, there is nothing to compare
    with, and all documents with a letter stay, their language undetermined.
    """
    model = language.fit(docs)
    typical = language.typical_shares(model, docs)
    found = docs.withColumn("_found", language.settled(F.col("text"), F.col("lang"), docs, model, typical))
    return found.where("_found is not null").withColumn("lang", F.col("_found")).drop("_found")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones: that with the smallest id."""
    others = similar.similar_groups(docs).where("doc_id <> group_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of every secret; the documents stay."""
    found = docs.withColumn("_spans", secrets.secret_spans(F.col("text")))
    cleaned = found.withColumn("text", secrets.replaced(F.col("text"), F.col("_spans")))
    length = F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).drop("_spans")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that sources reach their weights; some are taken several times."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_similar),
    ("secret scans", remove_secrets),
    ("source mix", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn on the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"corpus_stage_{number}")
    return docs
