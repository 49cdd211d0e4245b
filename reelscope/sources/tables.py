"""Table schemas and Parquet I/O for catalogs and result tables.

A result table is a directory of Parquet files.  Every append writes one new
sub-directory (one per run), so a run's rows can be read back on their own and
a half-written run is never visible: Spark's commit protocol only moves files
out of the hidden ``_temporary`` folder when the job commits.  A table that
does not exist yet reads as an empty frame with its declared schema.

Jobs that change stored rows write them anew as a ``rewrite-`` folder beside the
runs.  One small file in the table's ``_versions`` folder then names the folders
that are replaced and the one that takes their place.  That file appears in one
step: readers see the old rows or the new ones, never a mix, and a job that
stops before it has changed nothing.  Appends may go on meanwhile; one job at a
time may rewrite a table.  Replaced folders stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LISTING = _schema(
    ("file_url", S), ("stage", S), ("relative_path", S), ("size", T.LongType()),
    ("last_modified", TS), ("md5", S), ("etag", S),
)

CHANGES = _schema(
    ("change_id", T.LongType()), ("stage", S), ("relative_path", S), ("size", T.LongType()),
    ("last_modified", TS), ("md5", S), ("action", S), ("is_update", T.BooleanType()),
    ("captured_at", TS),
)

PROBES = _schema(
    ("file_path", S), ("file_size_bytes", T.LongType()), ("duration_s", T.DoubleType()),
    ("audio_codec", S), ("error", S),
)


def catalog_schema(kind: str) -> T.StructType:
    return _schema(
        (f"{kind}_file", S), ("file_path", S), ("file_name", S),
        ("file_size_bytes", T.LongType()), ("ingested_at", TS),
    )


# Result tables: name -> (JSON column, time column, extra leading columns).
RESULT_TABLES = {
    "brand_sentiment_results": ("brand_sentiment_json", "analyzed_at"),
    "product_trend_results": ("trend_json", "analyzed_at"),
    "compliance_results": ("compliance_json", "analyzed_at"),
    "moderation_results": ("moderation_json", "analyzed_at"),
    "audio_transcriptions": ("transcription_result", "transcribed_at"),
    "video_transcriptions": ("transcription_result", "transcribed_at"),
    "audio_brand_mentions": ("brand_analysis", "transcribed_at"),
    "video_brand_mentions": ("brand_analysis", "transcribed_at"),
}


def result_schema(table: str) -> T.StructType:
    json_col, time_col = RESULT_TABLES[table]
    cols: list[tuple[str, T.DataType]] = [("file_path", S), ("file_name", S)]
    if table == "brand_sentiment_results":
        cols.append(("ingested_at", TS))
    cols += [(json_col, S), (time_col, TS)]
    return _schema(*cols)


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder (``{root}/{name}.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder, or any run in it, was written to its end."""
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}{{,/*}}/_SUCCESS")
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p))


def versions_path(table: str) -> str:
    return f"{table.rstrip('/')}/_versions"


def has_versions(spark: SparkSession, table: str) -> bool:
    """Whether a table is a folder whose rows follow its versions."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    fs = Path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(Path(table)) and fs.getFileStatus(Path(table)).isDirectory() and fs.exists(Path(versions_path(table)))


def current_runs(spark: SparkSession, table: str) -> list[str]:
    """Names of the folders (and single files) whose rows a table holds now."""

    def names(path: str) -> list[str]:
        p = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [n for n in found if n[0] not in "._"]

    # Versions first: a folder that they name was written before them, so the listing has it.
    versions = names(versions_path(table))
    changed = {r.value for r in spark.read.text([f"{versions_path(table)}/{v}" for v in versions]).collect()} if versions else set()
    return sorted(n for n in names(table) if f"-{n}" not in changed and (not n.startswith("rewrite-") or f"+{n}" in changed))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or a directory of run folders.

    With a schema, a missing table reads as an empty frame of that schema.
    """
    if has_versions(spark, path):
        return read_runs(spark, path, current_runs(spark, path), schema)
    if schema is not None and not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables by name from a root folder."""
    schema = {"stage_listing": LISTING, "stage_changes": CHANGES, "media_probes": PROBES}.get(name)
    if schema is None and name in RESULT_TABLES:
        schema = result_schema(name)
    return read_table(spark, table_path(root, name), schema)


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_run(df: DataFrame, table: str, run_id: str | None = None) -> str:
    """Append ``df`` to a table directory as one run folder; returns its path.

    The table directory is created by the first append.
    """
    run_id = run_id or new_run_id()
    dest = f"{table.rstrip('/')}/run-{run_id}"
    df.write.mode("errorifexists").parquet(dest)
    _make_folder(df.sparkSession, versions_path(table))
    return dest


def runs_holding(stored: DataFrame, keys: DataFrame, table: str) -> list[str]:
    """Names of the runs (or single files) of a table that hold rows with one of the keys' values."""
    inside = rf".*/{table.rstrip('/').rsplit('/', 1)[-1]}/([^/]+)"
    rows = stored.withColumn("_run", F.regexp_extract("_metadata.file_path", inside, 1)).join(keys, keys.columns, "left_semi")
    return sorted(r[0] for r in rows.select("_run").distinct().collect())


def read_runs(spark: SparkSession, table: str, runs: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Rows of some runs of a table."""
    if not runs:
        return spark.createDataFrame([], schema or T.StructType())
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*(f"{table.rstrip('/')}/{run}" for run in runs))


def _make_folder(spark: SparkSession, path: str) -> None:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(p)


def replace_runs(rows: DataFrame, table: str, runs: list[str]) -> None:
    """Put ``rows`` in place of some runs of a table, in one step once the rows are written."""
    spark, name = rows.sparkSession, f"rewrite-{new_run_id()}"
    rows.write.parquet(f"{table.rstrip('/')}/{name}")
    folder = versions_path(table)
    _make_folder(spark, folder)
    draft, final = (spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{x}{name}") for x in (".", ""))
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(draft)
    out.write(bytearray("".join(f"{line}\n" for line in [f"+{name}", *(f"-{run}" for run in runs)]), "utf-8"))
    out.close()
    if not fs.rename(draft, final):
        raise OSError(f"could not publish {final}")


def replace_keys(table: str, keys: DataFrame, schema: T.StructType, rows: DataFrame | None = None) -> None:
    """Put ``rows`` (none: nothing) in place of all rows of a table that hold one of the keys' values.

    Only runs with such rows are written anew.
    """
    spark = keys.sparkSession
    if rows is None and not exists(spark, table):
        return
    runs = [] if not exists(spark, table) else runs_holding(read_table(spark, table, schema), keys, table)
    kept = read_runs(spark, table, runs, schema).join(keys, keys.columns, "left_anti").select(*schema.names)
    if runs or rows is not None:
        replace_runs(kept if rows is None else kept.unionByName(rows), table, runs)


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
