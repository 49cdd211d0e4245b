"""Upkeep of the stored tables: merging small runs, dropping copied rows, erasing deleted files.

Both jobs rewrite tables by versions (see ``sources.tables``): readers see a
table before or after the change, and a job that stops midway can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelscope.session import store
from reelscope.sources.tables import (
    RESULT_TABLES, append_run, catalog_schema, current_runs, new_run_id, read_runs, read_table, replace_keys, replace_runs, result_schema,
)

# Tables with rows about the files of each stage.
STAGE_TABLES = {
    "video": ["video_catalog", "brand_sentiment_results", "product_trend_results", "compliance_results", "moderation_results",
              "video_transcriptions", "video_brand_mentions"],
    "audio": ["audio_catalog", "audio_transcriptions", "audio_brand_mentions"],
}


def compact_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Merge the runs of a result table into one, keeping one of the rows that are equal in every column.

    Returns one row (target, rows_before, rows_after, copied_rows, paths);
    copied_rows counts the distinct rows that had copies.  A table that is one
    merged run already is only counted.
    """
    schema, counts = result_schema(name), Observation()
    runs = current_runs(spark, table)
    merged = len(runs) == 1 and runs[0].startswith("rewrite-")
    if not merged:
        rows = read_runs(spark, table, runs, schema).groupBy(*schema.names).agg(F.count("*").alias("copies"))
        rows = rows.observe(counts, F.sum("copies").alias("rows"), F.count_if(F.col("copies") > 1).alias("copied"))
        replace_runs(rows.select(*schema.names), table, runs)
    before, copied = (F.count("*"), 0) if merged else (F.lit(counts.get["rows"] or 0), counts.get["copied"])
    return read_table(spark, table, schema).agg(
        F.lit(name).alias("target"), before.cast("long").alias("rows_before"), F.count("*").alias("rows_after"),
        F.lit(copied).cast("long").alias("copied_rows"), F.count_distinct("file_path").alias("paths"))


def compact_result_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``compact_table`` for every result table in a folder, one row each."""
    parts = [compact_table(spark, f"{tables}/{name}", name) for name in RESULT_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _schema(name: str):
    return result_schema(name) if name in RESULT_TABLES else catalog_schema(name.removesuffix("_catalog"))


def purge_deleted_media(spark: SparkSession, orphans: DataFrame, tables: str) -> DataFrame:
    """Erase every row about deleted files from the catalogs and result tables in a folder.

    ``orphans`` holds (stage, file_path, deleted_at).  What will go is written to
    a journal first, then table by table is changed.  The next call completes a
    purge that was cut off before it looks for more.  Returns what this call
    completed: (target, file_path, rows_removed, deleted_at).
    """
    journal = f"{tables}/_purges"
    planned = read_table(spark, f"{journal}/planned", PURGED)
    finished = read_table(spark, f"{journal}/finished", "purge string")
    resumed = store(planned.join(finished, "purge", "left_anti"), "unfinished-purges")
    _erase(resumed, tables, journal)

    found = None
    purge = new_run_id()
    for stage, names in STAGE_TABLES.items():
        gone = orphans.where(F.col("stage") == stage).select("file_path", "deleted_at")
        for name in names:
            rows = read_table(spark, f"{tables}/{name}", _schema(name)).join(gone, "file_path").groupBy("file_path", "deleted_at").agg(
                F.count("*").alias("rows_removed"))
            rows = rows.select(F.lit(purge).alias("purge"), F.lit(name).alias("target"), "file_path", "rows_removed", "deleted_at")
            found = rows if found is None else found.unionByName(rows)
    added = spark.read.schema(PURGED).parquet(append_run(found, f"{journal}/planned"))
    _erase(added, tables, journal)
    return resumed.unionByName(added).drop("purge")


PURGED = "purge string, target string, file_path string, rows_removed long, deleted_at timestamp"


def _erase(planned: DataFrame, tables: str, journal: str) -> None:
    """Carry out planned purges, and note that they are finished."""
    if planned.isEmpty():
        return
    for name in sorted(r.target for r in planned.select("target").distinct().collect()):
        replace_keys(f"{tables}/{name}", planned.where(F.col("target") == name).select("file_path").distinct(), _schema(name))
    append_run(planned.select("purge").distinct(), f"{journal}/finished")
