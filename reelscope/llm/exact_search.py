"""Exact search for the highest inner products, by length and partial sums.

Vectors are met in order of descending length.  A rotation from the singular
vectors of the whole table moves most of a product into the first dimensions.
A partial sum over these, plus the lengths of what is left of both vectors,
bounds the product from above (Cauchy-Schwarz); only pairs whose bound reaches
the query's k-th best score so far are computed exactly, as integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.vector_blocks import in_blocks, integer_vectors, meet, values, vectors

# Candidates of a block that are met at once; the bar rises between them.
STEP = 64
# Rounding of a product of rotated vectors, at most, as a share of their lengths' product.
ROUNDING = 1e-9


def rotation(rows: DataFrame) -> np.ndarray:
    """Right singular vectors of all rows' vectors, the strongest first, as columns.

    Tasks add up products of dimensions; only their sums reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for b in batches:
            if b.num_rows:
                x = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1).astype(float)
                total = x.T @ x + (total if total.size else 0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    moments = sums.toArrow().sort_by("place")["value"].to_numpy()
    size = round(len(moments) ** 0.5)
    return np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1]


def first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every query's k highest scores, equal ones by smaller id, and their ranks from 0."""
    order = np.lexsort((ids, -score, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < k], rank[rank < k]


def search_block(asked: np.ndarray, q: np.ndarray, bar: np.ndarray, ids: np.ndarray, x: np.ndarray, turn: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the k best candidates of a block that reach the query's bar; raises the bars in place."""
    a, b = q @ turn, x @ turn
    lengths = [np.sqrt((y * y).sum(axis=1)) for y in (a, b)]
    order = np.argsort(-lengths[1])
    ids, x, b, far = ids[order], x[order], b[order], lengths[1][order]
    head = max(1, a.shape[1] // 4)
    left = [np.sqrt((y[:, head:] ** 2).sum(axis=1)) for y in (a, b)]
    held = tuple(np.zeros(0, np.int64) for _ in range(3))
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        slack = ROUNDING * lengths[0] * far[start]
        near = np.flatnonzero(lengths[0] * far[start] + slack >= bar)
        bound = a[near, :head] @ b[part, :head].T + left[0][near, None] * left[1][part]
        i, j = np.nonzero(bound >= (bar - slack)[near, None])
        i, j = near[i], j + start
        other = asked[i] != ids[j]
        i, j = i[other], j[other]
        score = np.einsum("ij,ij->i", q[i], x[j])
        on = score >= bar[i]
        held = tuple(np.concatenate(c) for c in zip(held, (i[on], ids[j[on]], score[on])))
        best, rank = first(held[0], held[2], held[1], k)
        held = tuple(c[best] for c in held)
        full = rank == k - 1
        bar[held[0][full]] = np.maximum(bar[held[0][full]], held[2][full])
    return asked[held[0]], held[1], held[2]


def search(pairs: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    """(query_id, id, score) of all candidates that may be among a query's k best, from pairs of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                asked, ids = values(batch, "asked_id", row), values(batch, "id", row)
                block = batch.column("asked_block")[row].as_py()
                bar = bars.setdefault(block, values(batch, "asked_bar", row).copy())
                sides = [vectors(batch, *side) for side in (("asked_vector", row, len(asked)), ("vector", row, len(ids)))]
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, search_block(asked, sides[0], bar, ids, sides[1], turn, k))), names=["query_id", "id", "score"])

    return pairs.mapInArrow(run, "query_id long, id long, score long")


def nearest(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): every query row's k highest inner products with other rows of the table.

    Components count as floor(256 * x); scores are exact integers within 64
    bits, and equal scores go by smaller id.  Queries with fewer than k other
    rows return them all.  ``integer_vectors`` tells which rows take part.
    """
    rows = integer_vectors(table, id_col, vector_col, asked=F.coalesce(is_query, F.lit(False)))
    turn = rotation(rows)
    candidates = in_blocks(rows, [F.desc("length"), F.col("id")], ["id", "vector"], F.max("length").alias("longest"))
    queries = rows.where("asked").select("id", "vector", "length", F.lit(float("-inf")).alias("bar"))

    # The k-th best product with the longest vectors is a first bar; blocks too short for it are never met.
    begun = in_blocks(queries, [F.col("id")], ["id", "vector", "bar"])
    tried = search(meet(candidates.where("block = 0"), begun), turn, k).groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    bars = tried.where(F.col("n") == k).select(F.col("query_id").alias("id"), F.col("low").cast("double").alias("bar"))
    queries = queries.drop("bar").join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    need = F.when(F.col("length") > 0, F.col("bar") / F.col("length")).otherwise(F.least("bar", F.lit(0.0)))
    queries = in_blocks(queries.withColumn("need", need), [F.col("need"), F.col("id")], ["id", "vector", "bar"], F.min("need").alias("need"))
    found = search(meet(candidates, queries, F.col("longest") * (1 + ROUNDING) >= F.col("asked_need")), turn, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
