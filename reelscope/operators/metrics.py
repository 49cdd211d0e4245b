"""Operations views of the analysis load: failures, daily throughput and
landing-to-result latency."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.envelope import with_document
from reelscope.sources.tables import RESULT_TABLES


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def analysis_error_summary(envelopes: DataFrame) -> DataFrame:
    """Per (source, error text): failed rows, distinct paths, first and last
    time, and the share of that source's stored rows.

    Failures are counted per text; the share's denominator is a plain row count
    per source, for which nothing is decoded.
    """
    failures = envelopes.where(F.col("error").isNotNull()).groupBy("source", "error").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_distinct("file_path").alias("failed_paths"),
        F.min("stored_at").alias("first_at"),
        F.max("stored_at").alias("last_at"),
    )
    # One row per result table.
    totals = F.broadcast(envelopes.groupBy("source").agg(F.count(F.lit(1)).alias("stored_rows")))
    return failures.join(totals, "source").select(
        "source", "error", "failed_rows", "failed_paths", "first_at", "last_at",
        (F.col("failed_rows") / F.col("stored_rows")).alias("share"),
    )


def daily_analysis_throughput(envelopes: DataFrame) -> DataFrame:
    """Per (source, UTC day): stored rows, failed rows, distinct paths."""
    return envelopes.groupBy("source", utc_day(F.col("stored_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("failed"),
        F.count_distinct("file_path").cast("bigint").alias("paths"),
    )


def analysis_latency_percentiles(catalog: DataFrame, results: dict[str, tuple[DataFrame, str]],
                                 accuracy: int = 10000) -> DataFrame:
    """Seconds from a path's first catalog arrival to each stored result, per
    analysis: exact row count and maximum, approximate p50/p90/p99 (each an
    actual latency; rank error at most 1/accuracy of the rows).

    ``results`` maps an analysis name to (result table, its time column).
    """
    first_seen = catalog.groupBy("file_path").agg(F.min("ingested_at").alias("first_seen"))
    parts = None
    for name, (df, time_col) in results.items():
        p = df.select(F.lit(name).alias("analysis"), "file_path", F.col(time_col).alias("stored_at"))
        parts = p if parts is None else parts.unionByName(p)
    lat = parts.join(first_seen, "file_path").select(
        "analysis",
        ((F.unix_micros("stored_at") - F.unix_micros("first_seen")) / F.lit(1e6)).alias("latency"),
    ).where(F.col("latency") >= 0)
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("analysis").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"), F.max("latency").alias("max_s")
    ).select(
        "analysis", "rows", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"), "max_s",
    )


def model_token_usage(tables: dict[str, DataFrame]) -> DataFrame:
    """Tokens that stored model calls consumed, per result table, UTC day and model.

    Equal rows stem from one call.  A call is metered if it tells both token
    numbers, as JSON integers from 0 up; nothing is estimated for the others.
    """
    def field(path: str, kind: str) -> str:
        value = f"try_variant_get(document, '{path}', 'variant')"
        return f"CASE WHEN schema_of_variant({value}) = '{kind.upper()}' THEN try_variant_get(document, '{path}', '{kind}') END"

    parts = []
    for name, df in tables.items():
        json_col, time_col = RESULT_TABLES[name]
        calls = with_document(df.distinct().select(json_col, time_col), json_col)
        parts.append(calls.select(
            F.lit(name).alias("source"), utc_day(F.col(time_col)).alias("day"), F.expr(field("$.model", "string")).alias("model"),
            *[F.expr(field(f"$.usage.{c}", "bigint")).alias(c) for c in ("prompt_tokens", "completion_tokens")]))
    metered = (F.col("prompt_tokens") >= 0) & (F.col("completion_tokens") >= 0)
    return functools.reduce(DataFrame.unionByName, parts).groupBy("source", "day", "model").agg(
        F.count("*").alias("calls"), F.count_if(metered).alias("metered_calls"),
        *[F.coalesce(F.sum(F.when(metered, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in ("prompt_tokens", "completion_tokens")])
