"""Expose the result tables and the typed views to SQL.

Result tables, the three dashboard views and the combined view of every video
are registered as SQL text over the table folders.  Spark resolves that text,
and so lists the folder, whenever a view is queried: rows appended or replaced
later appear without registering again.  ``brand_mentions_flat`` shows the
tables as they were when registered; register it again after an append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.envelope import decoding_items
from reelscope.functions.variant import field_items
from reelscope.operators import views
from reelscope.operators.status import VIDEO_ANALYSES
from reelscope.sources.tables import RESULT_TABLES, exists, has_versions, read_named, result_schema, table_path, versions_path

# Dashboard view -> its table, the fields of its payload and the same view of a frame.
DASHBOARD_VIEWS = {
    "brand_sentiment_flat": ("brand_sentiment_results", views.SENTIMENT_FIELDS, views.brand_sentiment_flat),
    "content_safety_summary": ("moderation_results", views.SAFETY_FIELDS, views.content_safety_summary),
    "compliance_dashboard": ("compliance_results", views.COMPLIANCE_FIELDS, views.compliance_dashboard),
}


# SQL name -> what it shows: the result tables and the four views that analysts query.
PUBLISHED = {
    **{name: name for name in RESULT_TABLES},
    "v_brand_sentiment_flat": "brand_sentiment_flat",
    "v_content_safety_summary": "content_safety_summary",
    "v_compliance_dashboard": "compliance_dashboard",
    "video_full_intelligence": "video_full_intelligence",
}


def _select(source: str, keep: list[str], items: list[str]) -> str:
    return f"SELECT {', '.join([*keep, *items])} FROM ({source})"


def table_sql(spark: SparkSession, root: str, name: str) -> str:
    """A query of one result table; one that does not exist yet is empty."""
    path, columns = table_path(root, name), result_schema(name)
    if not exists(spark, path):
        return f"SELECT {', '.join(f'CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}' for c in columns)} WHERE false"
    if not has_versions(spark, path):
        return f"SELECT * FROM parquet.`{path}{{,/run-*}}`"
    # The versions come first, so that the folders they name are there when the others are listed.
    run = f"regexp_extract(t._metadata.file_path, '.*/{path.rsplit('/', 1)[-1]}/([^/]+)', 1)"
    return (f"SELECT /*+ BROADCAST(v) */ {', '.join(f't.{c}' for c in columns.names)} "
            f"FROM (SELECT collect_list(value) AS changed FROM text.`{versions_path(path)}`) AS v "
            f"JOIN parquet.`{path}{{,/run-*,/rewrite-*}}` AS t ON NOT array_contains(v.changed, '-' || {run}) "
            f"AND ({run} NOT LIKE 'rewrite-%' OR array_contains(v.changed, '+' || {run}))")


def full_intelligence_sql(spark: SparkSession, root: str) -> str:
    """The query of every current video with its latest stored row of each analysis.

    Of rows with the latest time the smaller text counts, NULL last.  One
    grouped aggregate picks all five rows; only these are decoded.
    """
    files = (f"SELECT relative_path AS file_path FROM parquet.`{table_path(root, 'stage_listing')}` WHERE stage = 'video' "
             f"UNION SELECT relative_path FROM parquet.`{table_path(root, 'stage_changes')}` WHERE stage = 'video' AND action = 'INSERT'")
    rows, best, spec = [], [], []
    for tag, name in VIDEO_ANALYSES.items():
        text, time = RESULT_TABLES[name]
        short = {"trends": "trend", "transcript": "transcription"}.get(tag, tag)
        spec.append((tag, text, f"{short}_error", time if tag == "transcript" else f"{short}_analyzed_at"))
        rows.append(f"SELECT '{tag}' AS tag, file_path, {text} AS text, {time} AS time FROM ({table_sql(spark, root, name)})")
        best.append(f"min(CASE WHEN tag = '{tag}' THEN struct(-unix_micros(time) AS age, text IS NULL AS missing, text, time) END) AS {tag}")
    rows = " UNION ALL ".join(rows)
    sql = (f"SELECT file_path, {', '.join(f'{tag}.text AS {tag}_text, {tag}.time AS {tag}_time' for tag in VIDEO_ANALYSES)} FROM ({files}) "
           f"LEFT JOIN (SELECT file_path, {', '.join(best)} FROM ({rows}) GROUP BY file_path) USING (file_path)")
    keep = ["file_path", *(f"{tag}_{x}" for tag in VIDEO_ANALYSES for x in ("text", "time"))]
    for tag in VIDEO_ANALYSES:
        steps, outputs = decoding_items(f"{tag}_text", f"{tag}_")
        keep.remove(f"{tag}_text")
        sql = _select(_select(sql, keep, steps), keep, outputs)
        keep += [f"{tag}_payload", f"{tag}_error"]
    return _select(sql, ["file_path", "regexp_extract(file_path, '[^/]*$', 0) AS file_name"], [
        *(f"to_json({tag}_payload) AS {text}" for tag, text, *_ in spec), *(f"{tag}_error AS {error}" for tag, _, error, _ in spec),
        *(f"{tag}_time AS {time}" for tag, *_, time in spec)])


def dashboard_sql(spark: SparkSession, root: str, name: str) -> str:
    """The query of one dashboard view."""
    table, fields, of_frame = DASHBOARD_VIEWS[name]
    keep = ["file_path", "file_name", "analyzed_at"]
    steps, outputs = decoding_items(RESULT_TABLES[table][0])
    sql = _select(_select(table_sql(spark, root, table), keep, steps), keep, outputs)
    steps, outputs = field_items("payload", fields)
    sql = _select(_select(sql, keep, steps), keep, outputs)
    if fields[-1][0] == "__items":
        keep += [column for column, _, _ in fields[:-1]]
        sql = _select(sql, keep, ["explode(__items) AS b"])
        steps, outputs = field_items("b", views.BRAND_FIELDS)
        sql = _select(_select(sql, keep, steps), keep, outputs)
    return _select(sql, of_frame(spark.createDataFrame([], result_schema(table))).columns, [])


def _register(spark: SparkSession, name: str, sql: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")


def register_view(spark: SparkSession, root: str, name: str, sql_name: str | None = None) -> DataFrame:
    """Register one view or result table, as ``sql_name`` or its own name, and return it as a frame.

    A result table that does not exist yet is registered as empty.
    """
    sql_name = sql_name or name
    if name == "brand_mentions_flat":
        views.brand_mentions_flat(*(read_named(spark, root, f"{m}_brand_mentions") for m in ("audio", "video"))) \
            .createOrReplaceTempView(sql_name)
    elif name == "video_full_intelligence":
        _register(spark, sql_name, full_intelligence_sql(spark, root))
    else:
        _register(spark, sql_name, dashboard_sql(spark, root, name) if name in DASHBOARD_VIEWS else table_sql(spark, root, name))
    return spark.table(sql_name)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every result table under its name, and all typed views."""
    names = [*RESULT_TABLES, *DASHBOARD_VIEWS, "brand_mentions_flat", "video_full_intelligence"]
    for name in names:
        register_view(spark, root, name)
    return names


def publish_sql_views(spark: SparkSession, root: str) -> list[str]:
    """Register the names in ``PUBLISHED``; each shows what the tables hold when it is queried."""
    for sql_name, name in PUBLISHED.items():
        register_view(spark, root, name, sql_name)
    return list(PUBLISHED)


def view_state(spark: SparkSession, names: list[str]) -> DataFrame:
    """(name, rows, latest) of registered names: how many rows each shows now, and the latest of their result times."""
    out = None
    for name in names:
        view = spark.table(name)
        times = [F.max(c) for c in view.columns if c.endswith(("analyzed_at", "transcribed_at"))]
        latest = F.greatest(*times) if len(times) > 1 else times[0]
        row = view.agg(F.lit(name).alias("name"), F.count("*").alias("rows"), latest.alias("latest"))
        out = row if out is None else out.unionByName(row)
    return out


def brand_sentiment_flat_view(spark: SparkSession, root: str) -> DataFrame:
    return register_view(spark, root, "brand_sentiment_flat")


def content_safety_summary_view(spark: SparkSession, root: str) -> DataFrame:
    return register_view(spark, root, "content_safety_summary")


def compliance_dashboard_view(spark: SparkSession, root: str) -> DataFrame:
    return register_view(spark, root, "compliance_dashboard")


def video_full_intelligence_view(spark: SparkSession, root: str) -> DataFrame:
    return register_view(spark, root, "video_full_intelligence")


def export_full_intelligence(spark: SparkSession, root: str, out: str) -> None:
    """Write the combined view as Parquet to ``out`` (replacing it)."""
    spark.sql(full_intelligence_sql(spark, root)).write.mode("overwrite").parquet(out)
