"""Near-duplicate embeddings: rotated binary codes find and estimate, exact products decide.

Signs along random directions, drawn anew for every band, bring close vectors
together.  Random rotations turn a unit vector into a code of sign bits.  With
the stored correction factor of a code, its product with another rotated vector estimates the cosine without bias; pairs
whose confidence bound stays below the threshold are dropped, all others are
computed exactly in double precision.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.words import GOLD, mix
from reelscope.session import store

SIMILARITY = 0.95
# Bits of a code, at least; several rotations make them up.
BITS = 256
# A pair at the threshold shares no band with this probability, at most.
MISS = 1e-6
# Standard errors between an estimate and its confidence bound.
SURE = 5.0


@functools.lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Random rotations of vectors of this size, stacked to (BITS or more, size)."""
    draw = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-BITS // size))])


def band_sizes(count: int, similarity: float = SIMILARITY) -> tuple[int, int]:
    """Bits of a band and number of bands for a table of ``count`` vectors.

    A band's bits grow with the table, so that unlike vectors seldom meet; the
    number of bands keeps the share of missed pairs below MISS.
    """
    width = max(8, math.ceil(math.log2(count + 1)) + 2)
    agree = (1 - math.acos(similarity) / math.pi) ** width
    return width, math.ceil(math.log(MISS) / math.log(1 - agree))


@functools.lru_cache(maxsize=8)
def directions(size: int, width: int, bands: int) -> np.ndarray:
    """Independent random directions, (bands, size, width): shared ones would make bands miss the same pairs."""
    return np.random.default_rng((size, width)).standard_normal((bands, size, width))


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose rows have equal lengths."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def by_size(column: pa.Array) -> Iterator[np.ndarray]:
    """Row numbers of vectors of equal length."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def encode(vectors: DataFrame, width: int, bands: int) -> DataFrame:
    """(id, vector, code, factors, bands): sign bits, a correction factor per rotation, and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in by_size(b.column(1)):
                part = b.take(pa.array(rows))
                x = matrix(part.column(1))
                size = x.shape[1]
                turned = x @ rotations(size).T
                bits = turned > 0
                factors = np.abs(turned).reshape(len(x), -1, size).sum(axis=2) / math.sqrt(size)
                keys = np.zeros((len(x), bands), np.uint64)
                for k, drawn in enumerate(directions(size, width, bands)):
                    keys[:, k] = (x @ drawn > 0) @ (1 << np.arange(width, dtype=np.uint64))
                keys = mix(mix(keys + GOLD) + np.arange(bands, dtype=np.uint64) * GOLD + np.uint64(size << 32)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array([r.tobytes() for r in np.packbits(bits, axis=1)], pa.binary()),
                    pa.array(list(factors), pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64())),
                ], names=["id", "vector", "code", "factors", "bands"])

    return vectors.mapInArrow(run, "id long, vector array<double>, code binary, factors array<double>, bands array<long>")


def possible(pairs: DataFrame, similarity: float) -> DataFrame:
    """(a, b, vector) of the pairs whose estimated cosine may reach the threshold.

    ``pairs`` adds to a and b the vector of a and the code and factors of b.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in by_size(b.column(2)):
                for start in range(0, len(rows), 2000):
                    part = b.take(pa.array(rows[start : start + 2000]))
                    x = matrix(part.column(2))
                    size = x.shape[1]
                    codes = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(len(x), -1)
                    turned = x @ rotations(size).T
                    signs = np.unpackbits(codes, axis=1, count=turned.shape[1]) * 2.0 - 1
                    factors = part.column(4).flatten().to_numpy().reshape(len(x), -1)
                    products = (turned * signs).reshape(len(x), -1, size).sum(axis=2) / math.sqrt(size)
                    estimate = (products / factors).mean(axis=1)
                    error = np.sqrt((1 / factors**2 - 1).clip(0).mean(axis=1) / max(size - 1, 1) / factors.shape[1])
                    near = np.flatnonzero(estimate + SURE * error >= similarity)
                    yield part.select([0, 1, 2]).take(pa.array(near))

    return pairs.mapInArrow(run, "a long, b long, vector array<double>")


def exact(pairs: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of the rows (a, b, vector, other) whose cosine in double precision reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in by_size(b.column(2)):
                part = b.take(pa.array(rows))
                cosine = (matrix(part.column(2)) * matrix(part.column(3))).sum(axis=1)
                yield part.select([0, 1]).take(pa.array(np.flatnonzero(cosine >= similarity)))

    return pairs.mapInArrow(run, "a long, b long")


def neighbours(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
               similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    n_links counts the other rows whose cosine reaches ``similarity``;
    component_id is the smallest id reachable over links.  Vectors that are
    null, empty, zero or hold null or non-finite numbers link with nothing, nor
    do vectors of different lengths.  Equal vectors are compared once.  Rows
    that repeat an id count as vectors of their own and share a component.
    """
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    sound = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    groups = store(sound.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    # Of different vectors with one smallest id, which only repeated ids bring about, each gets a number of its own.
    groups = store(groups.withColumn("number", F.xxhash64("first", "vector")), "vectors")
    coded = store(encode(groups.select(F.col("number").alias("id"), "vector"), *band_sizes(groups.count(), similarity)), "codes")
    places = coded.select("id", F.explode("bands").alias("band"))
    a, b = (places.withColumnRenamed("id", x) for x in "ab")
    pairs = a.join(b, "band").where("a < b").select("a", "b").distinct()
    left = coded.select(F.col("id").alias("a"), "vector")
    right = coded.select(F.col("id").alias("b"), "code", "factors")
    near = possible(pairs.join(left, "a").join(right, "b").select("a", "b", "vector", "code", "factors"), similarity)
    other = coded.select(F.col("id").alias("b"), F.col("vector").alias("other"))
    links = store(exact(near.join(other, "b").select("a", "b", "vector", "other"), similarity), "vector-links")

    sizes = groups.select("number", "first", "copies")
    both = links.union(links.select("b", "a")).toDF("number", "other")
    others = both.join(sizes.select(F.col("number").alias("other"), F.col("copies").alias("n")), "other")
    counts = sizes.join(others.groupBy("number").agg(F.sum("n").alias("linked")), "number", "left")
    ends = [sizes.select(F.col("number").alias(x), F.col("first").alias(f"first_{x}")) for x in "ab"]
    # Equal vectors link too; their ids are ends of links with their first id.
    equal = sound.join(groups.where("copies > 1"), "vector").select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = connected_components(links.join(ends[0], "a").join(ends[1], "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).union(equal))
    totals = groups.select("number", "vector").join(counts, "number").select(
        "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    finished = rows.join(totals, "vector", "left").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return finished.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
