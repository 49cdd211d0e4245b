"""Corpus queries: each applies one operator to a whole table of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    exact_search,
    hard_negatives,
    languages,
    line_overlaps,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    secrets,
    subwords,
    vector_duplicates,
)
from reelscope.session import store
from reelscope.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def subword_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    model = subwords.load_model()
    coded = subwords.decode(subwords.encode(read(spark, root, "documents"), model), model)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def padded_batches(spark: SparkSession, root: str) -> DataFrame:
    """Length bucket and training batch of every document, with the least padding over the corpus."""
    sizes = store(subwords.count_tokens(read(spark, root, "documents"), subwords.load_model()), "sizes")
    return packing.pack(sizes).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    trusted = read(spark, root, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return quality.judge(read(spark, root, "documents"), trusted).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the strong patterns' matches."""
    found = secrets.scan(read(spark, root, "documents"))
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("long")

    return found.select(
        F.col("id").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(secrets.STRONG))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document and which document stands for it."""
    return near_duplicates.classes(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    return line_overlaps.remove_lines(read(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; held_out marks the others."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.learn(docs.where(~held_out), subwords.load_model())
    found = languages.predict(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    return vector_duplicates.neighbours(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, for contrastive training; every seventh one has the next label."""
    vec_id, label = F.col("vec_id"), F.col("label")
    label = F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    return hard_negatives.mine(read(spark, root, "embeddings"), vec_id % 50 == 0, label)


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = ranked_search.build(read(spark, root, "documents"))
    return ranked_search.search(index, read(spark, root, "benchmark"), "item_id").withColumnRenamed("query_id", "item_id")


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five other embeddings with the highest inner products for every fiftieth one."""
    return exact_search.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
