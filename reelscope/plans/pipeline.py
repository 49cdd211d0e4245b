"""Batch jobs that write tables: catalogs, the incremental analyses, the
opt-in transcription retry and the initial backfill.

Tables live under a folder the caller chooses (``tables``); result tables are
directories of run folders (see ``sources.tables``).  Jobs return the rows
they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import analyses as A
from reelscope.operators import repair
from reelscope.plans import queries
from reelscope.session import new_folder, store
from reelscope.sources.catalog import build_catalog, current_catalog, synced_catalog
from reelscope.sources.tables import append_run, catalog_schema, read_table, result_schema

VIDEO_TABLES = {
    "sentiment": "brand_sentiment_results",
    "trends": "product_trend_results",
    "compliance": "compliance_results",
    "moderation": "moderation_results",
}


def table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}"


def write_catalog(spark: SparkSession, listing: DataFrame, kind: str, tables: str) -> DataFrame:
    """Snapshot one stage's listing into ``{kind}_catalog``, replacing any
    earlier catalog; returns the table as stored."""
    path = table(tables, f"{kind}_catalog")
    build_catalog(listing, kind).write.mode("overwrite").parquet(path)
    return read_table(spark, path, catalog_schema(kind))


def apply_changes(spark: SparkSession, listing: DataFrame, changes: DataFrame, kind: str, tables: str) -> DataFrame:
    """Batch form of the catalog sync: the snapshot plus one row per distinct
    INSERT change record, written as ``{kind}_catalog``."""
    path = table(tables, f"{kind}_catalog")
    synced_catalog(listing, changes, kind).write.mode("overwrite").parquet(path)
    return read_table(spark, path, catalog_schema(kind))


def current(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    return current_catalog(read_table(spark, table(tables, f"{kind}_catalog"), catalog_schema(kind)), kind)


def analyze(spark: SparkSession, analysis: str, catalog: DataFrame, tables: str,
            backend_factory: Callable[[], object], now: dt.datetime | None = None) -> A.RunResult:
    """One video analysis (sentiment, trends, compliance or moderation) over
    the current video catalog."""
    return A.analyze_video(spark, analysis, catalog, table(tables, VIDEO_TABLES[analysis]), backend_factory, now=now)


def transcribe(spark, kind, catalog, tables, backend_factory, now=None) -> A.RunResult:
    return A.transcribe_new(spark, kind, catalog, table(tables, f"{kind}_transcriptions"), backend_factory, now=now)


def mentions(spark, kind, tables, backend_factory) -> A.RunResult:
    t = read_table(spark, table(tables, f"{kind}_transcriptions"), result_schema(f"{kind}_transcriptions"))
    return A.analyze_mentions(spark, kind, t, table(tables, f"{kind}_brand_mentions"), backend_factory)


def _as_target_rows(res: A.RunResult, target: str, result_col: str, time_col: str) -> DataFrame:
    return res.rows.select(F.lit(target).alias("target"), "file_path", "file_name",
                           F.col(result_col).alias("result"), F.col(time_col).alias("stored_at"))


def initial_backfill(spark: SparkSession, listing: DataFrame, changes: DataFrame, tables: str,
                     backend_factory: Callable[[], object], now: dt.datetime | None = None) -> DataFrame:
    """Build both catalogs (snapshot, then the change feed), run every
    analysis once, transcripts before mentions, and return every appended
    row tagged with its table.  A second call appends nothing."""
    for kind in ("video", "audio"):
        apply_changes(spark, listing, changes, kind, tables)
    video, audio = current(spark, tables, "video"), current(spark, tables, "audio")
    out = []
    for a, t in VIDEO_TABLES.items():
        r = analyze(spark, a, video, tables, backend_factory, now)
        out.append(_as_target_rows(r, t, A.RESULT_JSON[t], "analyzed_at"))
    for kind, cat in (("audio", audio), ("video", video)):
        r = transcribe(spark, kind, cat, tables, backend_factory, now)
        out.append(_as_target_rows(r, f"{kind}_transcriptions", "transcription_result", "transcribed_at"))
    for kind in ("audio", "video"):
        r = mentions(spark, kind, tables, backend_factory)
        out.append(_as_target_rows(r, f"{kind}_brand_mentions", "brand_analysis", "transcribed_at"))
    rows = out[0]
    for o in out[1:]:
        rows = rows.unionByName(o)
    return rows


def write_brand_directory(spark: SparkSession, root: str, tables: str) -> DataFrame:
    """Write the directory of brands in the result tables under ``root`` as a table for later joins."""
    path = table(tables, "brand_directory")
    queries.brand_directory(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_result_payloads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sort all stored documents into sound ones (table ``sound_payloads``) and the rest (``quarantined_payloads``).

    The tables are written to the folder ``target``, by default a new one in the
    work folder; stored results stay as they are.  Returns every row with its status.
    """
    target = target or new_folder(spark, "payloads")
    tables = queries.Tables(spark, root)
    parts = [repair.repaired_payloads(tables[name], name) for name in repair.TABLES]
    rows = store(functools.reduce(DataFrame.unionByName, parts), "repairs")
    append_run(rows.where("status IN ('clean', 'repaired')").drop("violations"), f"{target}/sound_payloads")
    append_run(rows.where("status = 'quarantined'"), f"{target}/quarantined_payloads")
    return rows
