"""Prepares a table of documents for training, stage by stage.

Toxic documents go, then the lines that sites repeat, then near-duplicate texts but one of each group;
what is left is mixed to the target weights of its sources and encoded. ``run`` writes the result of
every stage as Parquet below the session's shared folder and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportfold.llm import byte_bpe, jaccard, mixing, site_lines, toxicity
from reportfold.llm.batches import utf8
from reportfold.session import materialize, output_dir
from reportfold.sources.tables import read_table

SENT_IDS = 2_000_000  # ids of dropped documents sent to all tasks; more meet the texts in a shuffle


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, does not reject. Texts that are NULL or
    empty stay, and so do all columns, whatever their names."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    return toxicity.score(packed, model).where("score < 0.5").select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many documents of their source repeat."""
    cleaned = site_lines.drop_site_lines(docs, "source", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those whose near-duplicate group has a smaller id. Texts without words, and rows
    without an id, are in no group and stay."""
    copies = materialize(jaccard.similar_texts(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id"))
    return docs.join(F.broadcast(copies) if copies.count() <= SENT_IDS else copies, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    coded = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "source", "text")))
    return coded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == utf8("text")).alias("lossless"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_site_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), output_dir(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
