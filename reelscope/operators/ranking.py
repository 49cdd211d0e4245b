"""Global 1-based positions over a total order without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the order and sorted inside each
partition; a row's position is its index inside the partition plus the row
count of the partitions before it.  Only one count per partition reaches the
driver.  Range bounds are sampled anew whenever a plan runs, so the sorted rows
are stored with their partition and index; counts and positions come from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import store


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    )
    ranged = store(ranged, "ranked")
    counts = ranged.groupBy("__pid").count().collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["__pid"]):
        offsets[r["__pid"]] = running
        running += r["count"]
    if not offsets:
        return ranged.withColumn(name, F.lit(None).cast("bigint")).drop("__pid", "__mid")
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    # monotonically_increasing_id = partition index << 33 | row index in partition
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return ranged.withColumn(name, (offset_map[F.col("__pid")] + local + 1).cast("bigint")).drop("__pid", "__mid")
