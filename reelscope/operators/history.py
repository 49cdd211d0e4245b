"""Which version of a file each stored result judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.status import result_times


def result_file_versions(catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(analysis, file_path, analyzed_at) of every stored result, with the file version that was the latest then.

    Versions are a path's distinct ``ingested_at``, numbered from 1; the largest
    size counts.  ``replaced_at`` is the time of the next version, and
    ``newer_versions`` counts all later ones.  Results of files that were never
    catalogued, or older than the first version, have no version.

    Results and versions meet in windows over one path and day; one row per path
    and day carries counts and neighbours across days.  So a live recording that
    is overwritten all the time is spread over as many tasks as it has days.
    """
    day = F.to_date("at").alias("day")
    versions = catalog.groupBy("file_path", F.col("ingested_at").alias("at")).agg(F.max("file_size_bytes").alias("size"))
    version = F.struct("at", "size")
    versions = versions.select("file_path", day, "at", F.lit(None).cast("string").alias("analysis"), version.alias("version"))
    results = result_times(tables).select("file_path", F.to_date("ts").alias("day"), F.col("ts").alias("at"), "analysis").distinct()
    events = versions.unionByName(results, allowMissingColumns=True)

    # A version counts for a result of the same instant, so versions come first.
    upto = Window.partitionBy("file_path", "day").orderBy("at", F.col("analysis").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    after = upto.rowsBetween(1, Window.unboundedFollowing)
    placed = events.select(
        "*", F.count("version").over(upto).alias("count_today"), F.last("version", ignorenulls=True).over(upto).alias("last_today"),
        F.first("version", ignorenulls=True).over(after).alias("next_today")).where("analysis is not null")

    days = events.groupBy("file_path", "day").agg(
        F.count("version").alias("count"), F.min("version").alias("first"), F.max("version").alias("last"))
    path = Window.partitionBy("file_path").orderBy("day")
    before, later = path.rowsBetween(Window.unboundedPreceding, -1), path.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(
        "file_path", "day", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("count_before"),
        F.last("last", ignorenulls=True).over(before).alias("last_before"), F.first("first", ignorenulls=True).over(later).alias("next_later"),
        F.sum("count").over(Window.partitionBy("file_path")).alias("total"))

    number = F.col("count_before") + F.col("count_today")
    judged = F.coalesce("last_today", "last_before")
    return placed.join(days, ["file_path", "day"]).select(
        "analysis", "file_path", F.col("at").alias("analyzed_at"), F.when(number > 0, number).cast("int").alias("version"),
        judged["at"].alias("version_at"), judged["size"].alias("version_bytes"),
        F.coalesce("next_today", "next_later")["at"].alias("replaced_at"), (F.col("total") - number).alias("newer_versions"))
