"""Prepares raw documents for training: filter, remove repetition and secrets, plan the batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import line_overlaps, near_duplicates, packing, quality, secrets, subwords
from reelscope.llm.queries import read
from reelscope.session import store


def keep_sound_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = read(spark, root, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return quality.sound(docs, trusted)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages of earlier documents; documents with nothing else go."""
    left = line_overlaps.remove_lines(docs).where((F.col("lines_removed") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class.

    A document is a doc_id with its text: different texts under one doc_id are
    judged apart, after documents whose doc_id is their own; rows equal in both
    stay or go together.  Rows with a null doc_id stay.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_shared"))
    # Numbers above all usual ids, so that the smallest one of a class is an own doc_id where there is one.
    high = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    # What is stored has a known size: Spark broadcasts it where it is small, and texts stay where they are.
    rows = docs.join(store(shared, "shared-ids"), "doc_id", "left").withColumn("_number", F.when(F.col("_shared"), high).otherwise(F.col("doc_id")))
    copies = near_duplicates.classes(rows, "_number").where("not kept").select(F.col("id").alias("_number"))
    return rows.join(store(copies, "copies"), "_number", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with a mark in place of every secret."""
    clean = secrets.redact(docs, secrets.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def plan_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their number of tokens, length bucket and batch; these replace columns of the same names."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    packed = packing.pack(store(subwords.count_tokens(rows, subwords.load_model(), "row"), "sizes"))
    added = packed.columns[1:]
    return packed.select(*(F.col("id")[c].alias(c) for c in docs.columns if c not in added), *added)


STAGES = [
    ("quality rules", keep_sound_text),
    ("line dedup", drop_shared_passages),
    ("near-duplicates", keep_one_of_each),
    ("secret scans", blank_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table of a folder, each on what the one before it stored."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
