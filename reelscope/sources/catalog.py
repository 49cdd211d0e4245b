"""Video and audio catalogs built from a stage listing and its change feed.

A catalog has one row per file arrival: ``{kind}_file`` (the file's URI),
``file_path`` (path inside the stage), ``file_name``, ``file_size_bytes`` and
``ingested_at`` (the file's modification time, not the load time).

* The snapshot is the listing's rows for one stage.
* Syncing appends one row per distinct INSERT change record.  Deletes are not
  applied, so a deleted file stays catalogued, and an overwrite adds a second
  row for the same path.
* The *current* catalog keeps one row per path: latest ``ingested_at``, then
  larger size, then smaller URI.  It is the input every analysis works on.

Paths are kept byte for byte: no trimming, case folding or normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import encode_path, file_name


def build_catalog(listing: DataFrame, kind: str) -> DataFrame:
    """Snapshot of one stage's listing as catalog rows."""
    return listing.where(F.col("stage") == kind).select(
        F.col("file_url").alias(f"{kind}_file"),
        F.col("relative_path").alias("file_path"),
        file_name(F.col("relative_path")).alias("file_name"),
        F.col("size").alias("file_size_bytes"),
        F.col("last_modified").alias("ingested_at"),
    )


def stage_root(listing: DataFrame, kind: str, default: str | None = None) -> str:
    """The URI prefix a stage's listing puts before the encoded path.

    Read from one listing row (a single scalar reaches the driver).
    """
    row = (
        listing.where(F.col("stage") == kind)
        .select("file_url", encode_path(F.col("relative_path")).alias("enc"))
        .where(F.col("file_url").endswith(F.col("enc")))
        .select(F.expr("substring(file_url, 1, length(file_url) - length(enc))").alias("root"))
        .limit(1)
        .collect()
    )
    if row:
        return row[0]["root"]
    if default is None:
        raise ValueError(f"no listing row for stage {kind!r}; pass the stage URI root")
    return default


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; redelivered records are identical copies."""
    return changes.dropDuplicates(["change_id"])


def change_rows(changes: DataFrame, kind: str, root: str) -> DataFrame:
    """Catalog rows for the INSERT records of one stage (deletes ignored)."""
    return inserted_rows(distinct_changes(changes.where((F.col("stage") == kind) & (F.col("action") == "INSERT"))), kind, root)


def inserted_rows(inserts: DataFrame, kind: str, root: str) -> DataFrame:
    """Catalog rows for INSERT records of one stage that are already distinct."""
    return inserts.select(
        F.concat(F.lit(root), encode_path(F.col("relative_path"))).alias(f"{kind}_file"),
        F.col("relative_path").alias("file_path"),
        file_name(F.col("relative_path")).alias("file_name"),
        F.col("size").alias("file_size_bytes"),
        F.col("last_modified").alias("ingested_at"),
    )


def synced_catalog(listing: DataFrame, changes: DataFrame, kind: str, root: str | None = None) -> DataFrame:
    """The catalog after the snapshot and every change record: the batch
    equivalent of the streaming sync."""
    root = root if root is not None else stage_root(listing, kind)
    return build_catalog(listing, kind).unionByName(change_rows(changes, kind, root))


def current_catalog(catalog: DataFrame, kind: str) -> DataFrame:
    """One row per file_path: latest ingested_at, then larger size, then the
    smaller URI.

    Uses a grouped min over a struct rather than a window, so the map side
    combines rows before the shuffle and a path that is overwritten all the
    time (a hot key) costs one row per partition, not one task's memory.
    """
    uri = f"{kind}_file"
    best = F.min(
        F.struct(
            (-F.unix_micros("ingested_at")).alias("k1"),
            (-F.col("file_size_bytes")).alias("k2"),
            F.col(uri).alias("k3"),
            F.col("file_name"),
            F.col("file_size_bytes"),
            F.col("ingested_at"),
        )
    ).alias("b")
    return catalog.groupBy("file_path").agg(best).select(
        F.col("b.k3").alias(uri),
        "file_path",
        F.col("b.file_name").alias("file_name"),
        F.col("b.file_size_bytes").alias("file_size_bytes"),
        F.col("b.ingested_at").alias("ingested_at"),
    )


# Reference SQL (DuckDB) of the catalog snapshots over stage_listing.
VIDEO_CATALOG_SQL = """
SELECT file_url AS video_file, relative_path AS file_path, regexp_extract(relative_path, '[^/]*$') AS file_name,
       size AS file_size_bytes, last_modified AS ingested_at
FROM stage_listing WHERE stage = 'video'
"""
AUDIO_CATALOG_SQL = VIDEO_CATALOG_SQL.replace("video_file", "audio_file").replace("'video'", "'audio'")
