"""Dashboard and KPI reports over the typed views.

All are grouped aggregates (partial aggregation on the map side, so a popular
brand or action costs one row per partition before the shuffle), top-k reads
(``TakeOrderedAndProject``) or ordered queues numbered without a single-task
window.  Values compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.ranking import with_positions

QUEUE_ACTIONS = ("remove", "restrict", "flag_for_review")
FAILING_RECOMMENDATIONS = ("reject", "escalate", "approve_with_edits")


def pct_half_up(part, whole):
    """100 * part / whole rounded half-up to one decimal from the exact
    fraction, in integer arithmetic (23 of 80 gives 28.8, 1 of 16 gives 6.3);
    NULL when whole is 0."""
    part, whole = part.cast("bigint"), whole.cast("bigint")
    return F.when(whole > 0, F.floor((part * 2000 + whole) / (whole * 2)) / 10.0)


def top_brands(flat: DataFrame, k: int = 20) -> DataFrame:
    """Top k detected brands by appearances (array entries, not files)."""
    return (
        flat.groupBy("detected_brand")
        .agg(
            F.count(F.lit(1)).alias("total_appearances"),
            F.count_if(F.col("brand_specific_sentiment") == "positive").alias("positive_count"),
        )
        .withColumn("positive_pct", pct_half_up(F.col("positive_count"), F.col("total_appearances")))
        .orderBy(F.col("total_appearances").desc(), F.col("detected_brand").asc_nulls_last())
        .limit(k)
    )


def moderation_queue(safety: DataFrame) -> DataFrame:
    """Rows needing moderation action: remove, then restrict, then
    flag_for_review; ties by file_name, then file_path."""
    severity = (
        F.when(F.col("moderation_action") == "remove", 1)
        .when(F.col("moderation_action") == "restrict", 2)
        .otherwise(3)
    )
    q = safety.where(F.col("moderation_action").isin(*QUEUE_ACTIONS)).withColumn("__sev", severity)
    q = with_positions(q, [F.col("__sev").asc(), F.col("file_name").asc(), F.col("file_path").asc()])
    return q.select(
        "position", "file_path", "file_name", "safety_rating", "moderation_action",
        "violence_level", "hate_speech_level", "age_rating",
    )


def compliance_failures(dashboard: DataFrame) -> DataFrame:
    """Reject, escalate and approve_with_edits rows, lowest brand-safety score
    first (NULL scores last), then file_name, then file_path."""
    q = dashboard.where(F.col("approval_recommendation").isin(*FAILING_RECOMMENDATIONS))
    q = with_positions(
        q,
        [F.col("brand_safety_score").asc_nulls_last(), F.col("file_name").asc(), F.col("file_path").asc()],
    )
    return q.select(
        "position", "file_path", "file_name", "placement_quality", "ftc_compliant",
        "brand_safety_score", "approval_recommendation",
    )


def headline_kpis(flat: DataFrame, safety: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Exactly one row: distinct brands, positive share, flagged videos and
    compliance failures.  The three views are tagged and unioned so one global
    aggregate computes all four numbers; empty views give zeros."""
    tagged = (
        flat.select(
            F.lit(1).alias("src"), F.col("detected_brand").alias("brand"),
            F.col("brand_specific_sentiment").alias("val"),
        )
        .unionByName(safety.select(F.lit(2).alias("src"), F.lit(None).cast("string").alias("brand"),
                                   F.col("moderation_action").alias("val")))
        .unionByName(dashboard.select(F.lit(3).alias("src"), F.lit(None).cast("string").alias("brand"),
                                      F.col("approval_recommendation").alias("val")))
    )
    src, val = F.col("src"), F.col("val")
    agg = tagged.agg(
        F.count_distinct(F.col("brand")).alias("total_brands"),
        F.count_if(src == 1).alias("flat_rows"),
        F.count_if((src == 1) & (val == "positive")).alias("positive_rows"),
        F.count_if((src == 2) & val.isin(*QUEUE_ACTIONS)).alias("flagged_count"),
        F.count_if((src == 3) & val.isin(*FAILING_RECOMMENDATIONS)).alias("compliance_fail_count"),
    )
    return agg.select(
        F.col("total_brands").cast("bigint").alias("total_brands"),
        F.coalesce(pct_half_up(F.col("positive_rows"), F.col("flat_rows")), F.lit(0.0)).alias("positive_pct"),
        F.col("flagged_count").cast("bigint").alias("flagged_count"),
        F.col("compliance_fail_count").cast("bigint").alias("compliance_fail_count"),
    )


def value_counts(df: DataFrame, column: str, name: str) -> DataFrame:
    """(value, count) over non-null values, compared exactly as stored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sentiment_distribution(flat: DataFrame) -> DataFrame:
    return value_counts(flat, "brand_specific_sentiment", "sentiment")


def moderation_breakdown(safety: DataFrame) -> DataFrame:
    return value_counts(safety, "moderation_action", "action")


def approval_breakdown(dashboard: DataFrame) -> DataFrame:
    return value_counts(dashboard, "approval_recommendation", "recommendation")


def brand_details(flat: DataFrame) -> DataFrame:
    """The brand detail table: seven flat columns, unchanged."""
    return flat.select(
        "file_name", "detected_brand", "brand_specific_sentiment", "brand_role",
        "sentiment_confidence", "screen_time_pct", "content_category",
    )


PLATFORMS = ("youtube", "tiktok", "instagram")


def platform_suitability(safety: DataFrame) -> DataFrame:
    """Six rows (platform x safe/unsafe); NULL counts as unsafe, so safe +
    unsafe is every row.  One pass computes all six counts."""
    agg = safety.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"{p}_safe") == F.lit(True)).alias(p) for p in PLATFORMS],
    )
    stack = ", ".join(
        f"'{p}', 'safe', {p}, '{p}', 'unsafe', n - {p}" for p in PLATFORMS
    )
    return agg.selectExpr(f"stack({2 * len(PLATFORMS)}, {stack}) as (platform, status, count)").select(
        "platform", "status", F.col("count").cast("bigint").alias("count")
    )


def safety_score_histogram(
    dashboard: DataFrame, lo: float = 1.0, hi: float = 10.0, bins: int = 9
) -> DataFrame:
    """Counts of brand_safety_score in ``bins`` equal bins over [lo, hi];
    the top edge joins the last bin; NULL and out-of-range scores are left
    out; empty bins are listed with count 0."""
    if not 1 <= bins <= 20:
        raise ValueError("bins must be between 1 and 20")
    if not hi > lo:
        raise ValueError("hi must be greater than lo")
    w = (hi - lo) / bins
    s = F.col("brand_safety_score")
    counted = (
        dashboard.where(s.isNotNull() & (s >= lo) & (s <= hi))
        .select(F.least(F.floor((s - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .count()
    )
    spark = dashboard.sparkSession
    # At most 20 bins on each side, so the join is broadcast by size.
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(w) + F.lit(w)).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
