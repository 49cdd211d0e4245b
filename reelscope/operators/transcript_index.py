"""Ranked full-text search over transcripts, from an index stored as tables.

``documents`` lists the transcripts in the index, ``postings`` how often each
term occurs in each.  Adding transcripts appends to both; a newer transcript of
a file takes the place of the one before.  Postings are sorted by term, so that
a search reads only the row groups that may hold its terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.text import nfc_lower
from reelscope.session import store
from reelscope.sources.tables import append_run, read_table

DOCUMENTS = "media string, file_path string, digest string, words long, added long"
POSTINGS = "term string, media string, file_path string, added long, times long"
KEY = ["media", "file_path"]
# Saturation of repeated terms and weight of a transcript's length.
K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """Runs of letters, marks and numbers, accents composed and letters lower-cased."""
    return F.regexp_extract_all(nfc_lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def current_documents(spark: SparkSession, index: str) -> DataFrame:
    newest = read_table(spark, f"{index}/documents", DOCUMENTS).groupBy(*KEY).agg(F.max(F.struct("added", "digest", "words")).alias("d"))
    return newest.select(*KEY, "d.*")


def add_transcripts(spark: SparkSession, transcripts: DataFrame, index: str) -> int:
    """Add what is new among usable (media, file_path, text, transcribed_at) rows; returns how many were added.

    A file's latest transcript counts, of equal times the smaller text; null texts are left out.
    """
    latest = transcripts.where("text is not null").groupBy(*KEY).agg(
        F.min(F.struct((-F.unix_micros("transcribed_at")).alias("age"), "text")).alias("t"))
    known = current_documents(spark, index)
    new = latest.select(*KEY, F.col("t.text").alias("text"), F.sha2("t.text", 256).alias("digest")).join(known, [*KEY, "digest"], "left_anti")
    added = (known.agg(F.max("added")).first()[0] or 0) + 1
    new = store(new.select(*KEY, "digest", F.lit(added).cast("long").alias("added"), terms(F.col("text")).alias("terms")), "new-transcripts")
    count = new.count()
    if count:
        postings = new.select(*KEY, "added", F.explode("terms").alias("term")).groupBy("term", *KEY, "added").agg(F.count("*").alias("times"))
        # Documents come last: what has no document yet is not found.
        append_run(postings.repartitionByRange("term", "file_path").sortWithinPartitions("term"), f"{index}/postings")
        append_run(new.select(*KEY, "digest", F.size("terms").cast("long").alias("words"), "added"), f"{index}/documents")
    return count


def search(spark: SparkSession, index: str, queries: list[str], k: int = 10) -> DataFrame:
    """(query, rank, media, file_path, score): the k best transcripts for each query, by BM25.

    Equal scores go by media, then path; transcripts without any of the terms are left out.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))
    wanted = sorted({r.term for r in asked.collect()})
    documents = current_documents(spark, index).select(*KEY, "added", "words")
    totals = documents.agg(F.count("*").alias("n"), F.avg("words").alias("mean")).first()
    found = read_table(spark, f"{index}/postings", POSTINGS).where(F.col("term").isin(wanted)).join(documents, [*KEY, "added"])
    found = store(found, "postings-found")
    held = found.groupBy("term").agg(F.count("*").alias("held"))
    weight = F.log(1 + (F.lit(totals.n) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    length = 1 - B + B * F.col("words") / F.lit(totals.mean)
    score = F.round(F.sum(weight * (K1 + 1) * F.col("times") / (F.col("times") + K1 * length)), 6).alias("score")
    scored = found.join(held, "term").join(F.broadcast(asked), "term").groupBy("query", *KEY).agg(score)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), *KEY)).alias("rank")
    return scored.select("query", rank, *KEY, "score").where(F.col("rank") <= k)
