"""Alerts for videos that still lack an analysis result some hours after they landed."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.status import VIDEO_ANALYSES
from reelscope.sources.tables import RESULT_TABLES, append_run, current_runs, read_table, replace_runs, result_schema
from reelscope.streaming.jobs import read_feed

# First time that a file landed or got a result of an analysis, and the latest time in the feed.
SEEN = "what string, file_path string, at timestamp"
LANDED, PRESENT = "landed", "present"
ALERTS = "analysis string, file_path string, landed_at timestamp, due_at timestamp"


def _first_times(rows: DataFrame) -> DataFrame:
    """One row per file and event; repeated rows, and rows read again after a failure, change nothing."""
    at = F.when(F.col("what") == PRESENT, F.max("at")).otherwise(F.min("at")).alias("at")
    return rows.groupBy("what", "file_path").agg(at)


def alert_overdue_results(spark: SparkSession, listing: DataFrame, feed_dir: str, results: dict[str, str], state: str, checkpoint: str,
                          hours: int = 24, max_files: int | None = None) -> DataFrame:
    """Read what is new in the change feed and the result tables, then append the alerts that are due.

    ``results`` gives the folder of each video analysis's result files.  A file
    landed at its earliest time in the listing, or else in the feed.  It is
    overdue if no row was stored for it within ``hours``, failures included, and
    the feed has gone on beyond that.  Alerts are raised after all new records
    are read, in whatever order they came; each file and analysis gets one, and
    later results withdraw none.  Run it again and again, for example every few
    minutes: positions are kept in ``checkpoint``, file times and alerts in
    ``state``.  Returns all alerts so far.
    """
    feed = read_feed(spark, feed_dir, max_files)
    landed = feed.where("stage = 'video' AND action = 'INSERT'").select(F.lit(LANDED).alias("what"), F.col("relative_path").alias("file_path"), F.col("captured_at").alias("at"))
    streams = [landed, feed.select(F.lit(PRESENT).alias("what"), F.lit(None).cast("string").alias("file_path"), F.col("captured_at").alias("at"))]
    for analysis, folder in results.items():
        table = VIDEO_ANALYSES[analysis]
        rows = spark.readStream.schema(result_schema(table)).option("maxFilesPerTrigger", max_files or 1000).parquet(folder)
        streams.append(rows.select(F.lit(analysis).alias("what"), "file_path", F.col(RESULT_TABLES[table][1]).alias("at")))
    seen = f"{state}/seen"
    query = functools.reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(lambda batch, _: append_run(_first_times(batch), seen) and None)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    runs = current_runs(spark, seen)
    if len(runs) > 1:  # one small run again, however many batches there were
        replace_runs(_first_times(read_table(spark, seen, SEEN)), seen, runs)
    alerts = read_table(spark, f"{state}/alerts", ALERTS)
    new = overdue(listing, read_table(spark, seen, SEEN), hours).join(alerts, ["analysis", "file_path"], "left_anti")
    append_run(new.select(*alerts.columns), f"{state}/alerts")
    return read_table(spark, f"{state}/alerts", ALERTS)


def overdue(listing: DataFrame, seen: DataFrame, hours: int) -> DataFrame:
    """(analysis, file_path, landed_at, due_at) of every result that is due and was not stored in time."""
    present = seen.where(F.col("what") == PRESENT).agg(F.max("at")).first()[0]
    listed = listing.where("stage = 'video'").groupBy(F.col("relative_path").alias("file_path")).agg(F.min("last_modified").alias("listed"))
    files = seen.where(F.col("what") == LANDED).select("file_path", "at").join(listed, "file_path", "full").select(
        "file_path", F.coalesce("listed", "at").alias("landed_at"))
    due = files.withColumn("due_at", F.col("landed_at") + F.make_dt_interval(hours=F.lit(hours))).where(F.col("due_at") <= F.lit(present))
    wanted = due.withColumn("analysis", F.explode(F.array(*map(F.lit, VIDEO_ANALYSES))))
    stored = seen.select(F.col("what").alias("analysis"), "file_path", F.col("at").alias("stored_at"))
    return wanted.join(stored, ["analysis", "file_path"], "left").where("stored_at is null or stored_at > due_at").drop("stored_at")
