"""Product-trend reports: widespread trends, campaign prospects and
sponsored products shown without a disclosure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import brand_key
from reelscope.functions.variant import typed_fields
from reelscope.operators.views import decoded


def top_emerging_trends(trends_flat: DataFrame, k: int = 20) -> DataFrame:
    """The k trend keys seen in most videos (ties: more rows, then key)."""
    t = trends_flat.withColumn("trend_key", brand_key(F.col("trend_name"))).where(F.col("trend_key").isNotNull())
    c = F.col("confidence")
    return (
        t.groupBy("trend_key")
        .agg(
            F.count_distinct("file_path").cast("bigint").alias("videos"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            *[F.count_if(c == v).cast("bigint").alias(v) for v in ("high", "medium", "low")],
            F.sort_array(F.collect_set("trend_category")).alias("categories"),
        )
        .orderBy(F.col("videos").desc(), F.col("rows").desc(), F.col("trend_key").asc())
        .limit(k)
    )


def campaign_opportunities(results: DataFrame, k: int = 10) -> DataFrame:
    """Top k videos by campaign opportunity score within each content style.

    One row per path first (highest score, then latest analysis, then the
    smaller stored text), then a per-style ranking.  The ``rank <= k`` filter
    over ``row_number`` lets Spark keep only k rows per style on the map side
    before the shuffle, so a style holding most videos costs k rows per
    partition.
    """
    d = decoded(results, "product_trend_results").select("file_path", "trend_json", "payload", "analyzed_at")
    d = typed_fields(d, "payload", [
        ("score", "$.campaign_opportunity_score", "double"),
        ("content_style", "$.creator_demographics.content_style", "string"),
        ("campaign_angle_suggestion", "$.campaign_angle_suggestion", "string"),
    ]).where(F.col("score").isNotNull())
    best = d.groupBy("file_path").agg(
        F.min(F.struct(
            (-F.col("score")).alias("k1"), (-F.unix_micros("analyzed_at")).alias("k2"),
            F.col("trend_json").alias("k3"), "score", "content_style", "campaign_angle_suggestion",
        )).alias("b")
    ).select("file_path", "b.score", "b.content_style", "b.campaign_angle_suggestion")
    w = Window.partitionBy("content_style").orderBy(F.col("score").desc(), F.col("file_path").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("content_style", F.col("rank").cast("int").alias("rank"), "file_path", "score",
                "campaign_angle_suggestion")
    )


def sponsored_disclosure_gaps(products_flat: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Paths showing a sponsored product whose compliance review assessed the
    disclosure and found none."""
    sponsored = (
        products_flat.where(F.col("is_sponsored") == F.lit(True))
        .groupBy("file_path")
        .agg(F.sort_array(F.collect_set("product_name")).alias("sponsored_products"))
    )
    review = dashboard.groupBy("file_path").agg(
        F.count_if(F.col("disclosure_present").isNotNull()).alias("assessed"),
        F.count_if(F.col("disclosure_present") == F.lit(True)).alias("disclosed"),
        F.count_if(F.col("ftc_compliant") == F.lit(True)).alias("ftc"),
    ).where((F.col("assessed") > 0) & (F.col("disclosed") == 0))
    return sponsored.join(review, "file_path").select(
        "file_path", "sponsored_products", (F.col("ftc") > 0).alias("ftc_compliant_any"))
