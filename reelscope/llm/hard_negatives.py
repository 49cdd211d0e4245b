"""Hard negatives by exact scores from small float32 matrix products.

Integer vectors are split into residues modulo a few small primes.  Products
of residues stay below 2**24, so that float32 matrix products, the fastest
there are, hold them exactly; Chinese remaindering puts the signed scores
together again.  A first pass over all rows finds the positives of every
anchor, a second one the best rows of other labels in each positive's window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.vector_blocks import in_blocks, integer_vectors, meet, values, vectors
from reelscope.session import store

# The largest primes below 1024; together they hold every signed 64-bit number.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
# Dimensions of one float32 product: DEPTH * (1021 // 2)**2 is below 2**24.
DEPTH = 64
POSITIVES, NEGATIVES = 5, 3
# A negative's score in hundredths of its positive's.
WINDOW = (50, 95)
NONE = np.iinfo(np.int64).min


def residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Numbers modulo a prime, nearest to zero."""
    r = x % prime
    return np.where(r > prime // 2, r - prime, r)


def products(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Inner products of all rows of two integer matrices, none of which is beyond ``most`` on either side of zero."""
    total, scale = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        p, q = (residues(x, prime).astype(np.float32) for x in (a, b))
        left = -total
        for start in range(0, a.shape[1], DEPTH):
            left += (p[:, start : start + DEPTH] @ q[:, start : start + DEPTH].T).astype(np.int64)
        total += residues(left % prime * pow(scale, -1, prime), prime) * scale
        scale *= prime
        if scale > 2 * most + 1:
            break
    return total


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of each row's highest allowed score, then of its second, up to k; the first column wins ties."""
    scores = np.where(allowed, scores, NONE)
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        found = scores[rows, column] != NONE
        yield rows[found], column[found]
        scores[rows, column] = NONE


def scored(pairs: DataFrame, most: float, windows: bool) -> DataFrame:
    """(anchor_id, place, id, score) of a pair of blocks' best rows.

    Without windows these are rows of the anchor's label, place 0; with them,
    rows of other labels whose score fits the positive at that place.
    """

    def best(batch: pa.RecordBatch, row: int) -> Iterator[tuple[np.ndarray, ...]]:
        anchors, ids = values(batch, "asked_id", row), values(batch, "id", row)
        order = np.argsort(ids)
        ids, labels = ids[order], values(batch, "label", row)[order]
        score = products(vectors(batch, "asked_vector", row, len(anchors)), vectors(batch, "vector", row, len(ids))[order], most)
        same = values(batch, "asked_label", row)[:, None] == labels
        if not windows:
            for i, j in highest(score, same & (anchors[:, None] != ids), POSITIVES):
                yield anchors[i], np.zeros(len(i), np.int64), ids[j], score[i, j]
            return
        positives = values(batch, "asked_positives", row)
        for place in range(POSITIVES):
            positive = np.array([p[place] if place < len(p) else -1 for p in positives])[:, None]  # no score fits a negative one
            fits = (WINDOW[0] * positive <= 100 * score) & (100 * score <= WINDOW[1] * positive)
            for i, j in highest(score, fits & ~same, NEGATIVES):
                yield anchors[i], np.full(len(i), place), ids[j], score[i, j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for found in best(batch, row):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["anchor_id", "place", "id", "score"])

    return pairs.mapInArrow(run, "anchor_id long, place long, id long, score long")


def first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Rows of the k highest scores per key, with their rank from 1; equal scores by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor: Column, label: Column, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor row.

    An anchor's positives are its 5 best rows of the same label; a positive's
    negatives are the 3 best rows of other labels that score 50 to 95 % of it.
    Fewer rows are returned where there are fewer.  Scores are inner products
    of the components floor(256 * x); equal ones go by smaller id.  ``label`` is
    a whole number; rows without one take no part, nor do those that
    ``integer_vectors`` leaves out.
    """
    rows = integer_vectors(table.where(label.isNotNull()), id_col, vector_col, label=label.cast("long"), asked=F.coalesce(is_anchor, F.lit(False)))
    most = (rows.agg(F.max("length")).first()[0] or 0.0) ** 2 * (1 + 1e-9)
    candidates = in_blocks(rows, [F.col("id")], ["id", "label", "vector"])
    anchors = rows.where("asked")
    asked = in_blocks(anchors, [F.col("id")], ["id", "label", "vector"])
    positives = store(first(scored(meet(candidates, asked), most, windows=False), ["anchor_id"], POSITIVES).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    listed = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("list"))
    anchors = anchors.join(listed.select(F.col("anchor_id").alias("id"), F.col("list.positive_score").alias("positives")), "id")
    asked = in_blocks(anchors, [F.col("id")], ["id", "label", "vector", "positives"])
    negatives = first(scored(meet(candidates, asked), most, windows=True), ["anchor_id", "place"], NEGATIVES)
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
