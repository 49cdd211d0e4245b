"""Optimal length buckets and token-budget batches for padded training.

Texts in a batch are padded to a common length.  The bucket lengths that waste
the least padding over the whole corpus follow from its length histogram by
dynamic programming; batches then fill a token budget inside each bucket.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
BATCH_TOKENS = 65_536
# Bucket lengths are multiples of this, as accelerators like them; it also keeps the histogram short.
STEP = 8
ROWS_A_SHARD = 50_000


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Bucket lengths with the least total padded length.

    ``histogram`` holds (length, count) in ascending order of length.  With
    one bucket more, the best cost of the first j lengths is the minimum over i
    of cost(i) + length(j) * (texts in i..j): a lower envelope of lines that
    both slopes and queries walk in order, so each bucket takes linear time.
    """
    lengths = [n for n, _ in histogram]
    upto = [0]
    for _, c in histogram:
        upto.append(upto[-1] + c)
    n = len(lengths)
    cost: list[float] = [0.0] + [float("inf")] * n
    cuts = []
    for _ in range(min(buckets, n)):
        envelope: deque[tuple[int, float, int]] = deque()  # slope, intercept, i
        best, cut = [float("inf")] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for j in range(1, n + 1):
            if cost[j - 1] < float("inf"):
                line = (-upto[j - 1], cost[j - 1], j - 1)
                while len(envelope) > 1 and _hidden(envelope[-2], envelope[-1], line):
                    envelope.pop()
                envelope.append(line)
            x = lengths[j - 1]
            while len(envelope) > 1 and envelope[1][0] * x + envelope[1][1] <= envelope[0][0] * x + envelope[0][1]:
                envelope.popleft()
            slope, intercept, i = envelope[0]
            best[j], cut[j] = slope * x + intercept + x * upto[j], i
        cost = best
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(lengths[j - 1])
            j = cut[j]
    return ends[::-1]


def _hidden(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line b is nowhere below both a and c; slopes fall from a to c."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack(sizes: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Bucket and batch of every text.

    ``sizes`` holds (id, n_tokens); it is read several times, so pass stored
    rows.  Returns (id, n_tokens, bucket_tokens, batch_id): the length that the
    text is padded to and its batch, numbered over all buckets.  A batch holds
    as many texts as fit ``batch_tokens`` after padding; a text over the budget
    is a batch of its own.  Texts with no or null tokens have neither bucket
    nor batch.  Rows that repeat an id each get a place.
    """
    spark = sizes.sparkSession
    padded = sizes.select("id", "n_tokens", (F.ceil(F.col("n_tokens") / STEP) * STEP).alias("padded"))
    filled = padded.where("n_tokens > 0")
    histogram = sorted((r[0], r[1]) for r in filled.groupBy("padded").count().collect())
    plan, first, done = [], 0, 0
    for end in best_boundaries(histogram, buckets):
        rows = sum(c for n, c in histogram if done < n <= end)
        a_batch = max(1, batch_tokens // end)
        plan.append((done, end, a_batch, first))
        first, done = first + -(-rows // a_batch), end
    bounds = F.broadcast(spark.createDataFrame(plan, "above long, bucket_tokens long, a_batch long, first long"))
    shards = 64 + sum(c for _, c in histogram) // ROWS_A_SHARD
    placed = filled.join(bounds, (F.col("padded") > F.col("above")) & (F.col("padded") <= F.col("bucket_tokens")))
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    # Numbers inside a bucket: places inside a shard after the rows of the shards before it.
    before = placed.groupBy("bucket_tokens", "shard").count().select(
        "bucket_tokens", "shard",
        (F.sum("count").over(Window.partitionBy("bucket_tokens").orderBy("shard")) - F.col("count")).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("bucket_tokens", "shard").orderBy("id", "n_tokens")) - 1
    batch = F.col("first") + F.floor((F.col("place") + F.col("before")) / F.col("a_batch"))
    packed = placed.withColumn("place", place).join(before, ["bucket_tokens", "shard"]).select(
        "id", "n_tokens", "bucket_tokens", batch.cast("long").alias("batch_id"))
    none = sizes.where("n_tokens is null or n_tokens <= 0")
    return packed.unionByName(none.select("id", "n_tokens"), allowMissingColumns=True)
