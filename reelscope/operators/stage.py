"""Reports on the state of the file stages, from the listing and change feed.

Events per (stage, relative_path): a listing row counts as an insert at its
last_modified; change records follow, ordered by captured_at, then change_id.
Redelivered change records (same change_id) count once.  Everything is one
grouped aggregate per path over max-of-struct values, which combines on the
map side, so the live path that is overwritten all the time does not land in
one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import top_folder
from reelscope.sources.catalog import distinct_changes


def _events(listing: DataFrame, changes: DataFrame) -> DataFrame:
    cols = ["stage", "relative_path", "src", "ts", "cid", "action", "is_update", "size", "last_modified", "md5"]
    snap = listing.select(
        "stage", "relative_path", F.lit(0).alias("src"), F.col("last_modified").alias("ts"),
        F.lit(-1).cast("bigint").alias("cid"), F.lit("INSERT").alias("action"),
        F.lit(False).alias("is_update"), "size", "last_modified", "md5",
    )
    feed = distinct_changes(changes).select(
        "stage", "relative_path", F.lit(1).alias("src"), F.col("captured_at").alias("ts"),
        F.col("change_id").alias("cid"), "action", "is_update", "size", "last_modified", "md5",
    )
    return snap.select(*cols).unionByName(feed.select(*cols))


def path_states(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per (stage, relative_path) with its last event, its current
    version (latest insert by last_modified, ties by larger size), the number
    of insert events and whether it is deleted (last event a DELETE that is
    not part of an update)."""
    ins = F.col("action") == "INSERT"
    agg = _events(listing, changes).groupBy("stage", "relative_path").agg(
        F.max(F.struct("src", "ts", "cid", "action", "is_update", "size")).alias("last"),
        F.max(F.when(ins, F.struct("last_modified", "size", "md5"))).alias("cur"),
        F.count_if(ins).alias("inserts"),
    )
    return agg.withColumn(
        "deleted", (F.col("last.action") == "DELETE") & ~F.col("last.is_update")
    )


def catalog_orphans(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Paths whose last event is a plain DELETE although the catalog keeps
    them (deletes are never applied to the catalog)."""
    return path_states(listing, changes).where("deleted").select(
        "stage",
        F.col("relative_path").alias("file_path"),
        F.col("last.ts").alias("deleted_at"),
        F.col("last.size").alias("last_size"),
        F.col("inserts").cast("bigint").alias("inserts"),
    )


def current_versions(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Current version of every path that is not deleted."""
    return path_states(listing, changes).where(~F.col("deleted") & F.col("cur").isNotNull()).select(
        "stage", "relative_path",
        F.col("cur.last_modified").alias("last_modified"),
        F.col("cur.size").alias("size"),
        F.col("cur.md5").alias("md5"),
    )


def duplicate_content_uploads(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Groups of two or more current paths with the same (stage, md5, size);
    a NULL md5 never matches."""
    cur = current_versions(listing, changes).where(F.col("md5").isNotNull())
    return (
        cur.groupBy("stage", "md5", "size")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("relative_path")).alias("paths"),
            F.min("last_modified").alias("first_seen"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "stage", "md5", "size", F.col("copies").cast("bigint").alias("copies"), "paths", "first_seen",
            (F.col("size") * (F.col("copies") - 1)).cast("bigint").alias("wasted_bytes"),
        )
    )


def stage_usage_by_folder(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Files and bytes per stage and top-level folder, current state."""
    cur = current_versions(listing, changes).withColumn("folder", top_folder(F.col("relative_path")))
    return cur.groupBy("stage", "folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.max("size").cast("bigint").alias("largest_bytes"),
        F.count_if(F.col("size") == 0).cast("bigint").alias("empty_files"),
        F.max("last_modified").alias("last_upload"),
    )


# Reference SQL (DuckDB) over tables registered under their names.
_EVENTS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM stage_changes),
ev AS (
  SELECT stage, relative_path, 0 AS src, last_modified AS ts, CAST(-1 AS BIGINT) AS cid, 'INSERT' AS action,
         false AS is_update, size, last_modified, md5 FROM stage_listing
  UNION ALL
  SELECT stage, relative_path, 1, captured_at, change_id, action, is_update, size, last_modified, md5 FROM ch),
lastev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stage, relative_path
                                              ORDER BY src DESC, ts DESC, cid DESC) AS rn,
                        count(*) FILTER (WHERE action = 'INSERT') OVER (PARTITION BY stage, relative_path) AS inserts
                 FROM ev) WHERE rn = 1),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stage, relative_path
                                              ORDER BY last_modified DESC, size DESC, md5 DESC NULLS LAST) AS rn
                 FROM ev WHERE action = 'INSERT') WHERE rn = 1),
live AS (
  SELECT c.stage, c.relative_path, c.last_modified, c.size, c.md5 FROM cur c
  JOIN lastev l ON c.stage = l.stage AND c.relative_path = l.relative_path
  WHERE NOT (l.action = 'DELETE' AND NOT l.is_update))
"""

CATALOG_ORPHANS_SQL = _EVENTS_SQL + """
SELECT stage, relative_path AS file_path, ts AS deleted_at, size AS last_size, inserts
FROM lastev WHERE action = 'DELETE' AND NOT is_update
"""

DUPLICATE_CONTENT_UPLOADS_SQL = _EVENTS_SQL + """
SELECT stage, md5, size, count(*) AS copies, list_sort(list(relative_path)) AS paths,
       min(last_modified) AS first_seen, size * (count(*) - 1) AS wasted_bytes
FROM live WHERE md5 IS NOT NULL GROUP BY stage, md5, size HAVING count(*) >= 2
"""

STAGE_USAGE_BY_FOLDER_SQL = _EVENTS_SQL + """
SELECT stage, CASE WHEN strpos(relative_path, '/') > 0 THEN split_part(relative_path, '/', 1) ELSE '' END AS folder,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS total_bytes, max(size) AS largest_bytes,
       count(*) FILTER (WHERE size = 0) AS empty_files, max(last_modified) AS last_upload
FROM live GROUP BY ALL
"""
