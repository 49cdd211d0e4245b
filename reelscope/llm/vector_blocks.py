"""Integer vectors in blocks, so that a set of queries meets a whole table block by block.

A block is one row that holds the numbers and vectors of about a thousand
table rows.  Joining blocks of queries with blocks of candidates keeps the
joined rows few; each of them is one matrix product in a Python worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.ranking import with_positions
from reelscope.session import store

# A component x counts as floor(SCALE * x).
SCALE = 256
# Rows of a block.
ROWS = 1024
# Queries are broadcast up to this size; beyond it, Spark pairs the stored partitions.
BROADCAST_BYTES = 64 << 20


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """Stored (id, vector, length, ...) rows of the usable vectors of a table.

    Vectors that are null or hold null or non-finite components are left out,
    as are null ids.  Vectors get one size: shorter ones are filled up with
    zeros.  Of rows that repeat an id, the one with the smallest vector counts.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), *(c.alias(n) for n, c in more.items()))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col("id").isNotNull() & finite)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
    first = store(rows.groupBy("id").agg(F.min(F.struct("vector", *more)).alias("row")).select("id", "row.*"), "vectors")
    width = first.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return first.withColumn("vector", filled).withColumn("length", length)


def in_blocks(rows: DataFrame, order: list[Column], arrays: list[str], *measures: Column) -> DataFrame:
    """Stored blocks of rows that follow each other in an order: an array per column named, and aggregates.

    All arrays of a block list its rows in one order; ``vector`` is one long array.
    """
    placed = with_positions(rows, order)
    block = F.floor((F.col("position") - 1) / ROWS).alias("block")
    held = F.collect_list(F.struct(*arrays)).alias("held")
    found = placed.groupBy(block).agg(held, *measures)
    names = [F.flatten("held.vector").alias("vector") if n == "vector" else F.col(f"held.{n}").alias(n) for n in arrays]
    return store(found.select("block", *names, *(c for c in found.columns if c not in ("block", "held"))), "blocks")


def meet(candidates: DataFrame, queries: DataFrame, on: Column | None = None) -> DataFrame:
    """Every block of candidates with every block of queries that ``on`` allows; query columns are named asked_..."""
    size = queries.agg(F.sum(F.size("vector")) * 8).first()[0] or 0
    queries = queries.toDF(*(f"asked_{c}" for c in queries.columns))
    return candidates.join(F.broadcast(queries) if size <= BROADCAST_BYTES else queries, F.lit(True) if on is None else on)


def values(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    """An array column's values in one row."""
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def vectors(batch: pa.RecordBatch, column: str, row: int, count: int) -> np.ndarray:
    """The vectors of a block, a row each."""
    return values(batch, column, row).reshape(count, -1)
