"""Typed and flattened views over stored model results.

Every view decodes the envelope (any shape) once per stored row and reads
fields from the parsed VARIANT.  Flattening uses ``explode`` over the payload
array, so a row whose array is absent, not an array or empty gives no rows, and
repeated stored rows give repeated view rows.  Text is kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.envelope import with_decoded
from reelscope.functions.variant import typed_fields
from reelscope.sources.tables import RESULT_TABLES


def decoded(results: DataFrame, table: str) -> DataFrame:
    """Stored rows of one result table with shape, payload (VARIANT), error
    and stored_at."""
    json_col, time_col = RESULT_TABLES[table]
    return with_decoded(results, json_col).withColumn("stored_at", F.col(time_col))


def decode_result_envelopes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row of every given result table: source, file_path,
    stored_at, shape, payload (JSON text) and error."""
    parts = [
        decoded(df, name).select(
            F.lit(name).alias("source"),
            "file_path",
            "stored_at",
            "shape",
            F.to_json("payload").alias("payload"),
            "error",
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _explode(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    """One row per element of an ARRAY<VARIANT> column (none for NULL or [])."""
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, F.explode(array_col).alias(alias))


# (column, JSON path, type) of the fields that the dashboard views read.
SENTIMENT_FIELDS = [
    ("primary_brand", "$.primary_brand", "string"),
    ("overall_sentiment", "$.overall_sentiment", "string"),
    ("sentiment_confidence", "$.sentiment_confidence", "double"),
    ("competitive_positioning", "$.competitive_positioning", "string"),
    ("target_audience", "$.target_audience_inferred", "string"),
    ("content_category", "$.content_category", "string"),
    ("__items", "$.brands_detected", "array"),
]

BRAND_FIELDS = [
    ("detected_brand", "$.brand_name", "string"),
    ("brand_specific_sentiment", "$.sentiment", "string"),
    ("brand_role", "$.role", "string"),
    ("screen_time_pct", "$.screen_time_pct", "double"),
]

SAFETY_FIELDS = [
    ("safety_rating", "$.overall_safety_rating", "string"),
    ("harmful_detected", "$.harmful_content_detected", "boolean"),
    ("age_rating", "$.age_rating", "string"),
    ("moderation_action", "$.moderation_action", "string"),
    ("violence_level", "$.moderation_categories.violence", "string"),
    ("sexual_content_level", "$.moderation_categories.sexual_content", "string"),
    ("hate_speech_level", "$.moderation_categories.hate_speech", "string"),
    ("profanity_level", "$.moderation_categories.profanity", "string"),
    ("youtube_safe", "$.platform_suitability.youtube", "boolean"),
    ("tiktok_safe", "$.platform_suitability.tiktok", "boolean"),
    ("instagram_safe", "$.platform_suitability.instagram", "boolean"),
]

COMPLIANCE_FIELDS = [
    ("placement_quality", "$.brand_placement_quality", "string"),
    ("messaging_alignment", "$.messaging_alignment", "string"),
    ("tone_fit", "$.tone_assessment.tone_brand_fit", "string"),
    ("disclosure_present", "$.disclosure_compliance.disclosure_present", "boolean"),
    ("ftc_compliant", "$.disclosure_compliance.ftc_compliant", "boolean"),
    ("brand_safety_score", "$.brand_safety_score", "double"),
    ("approval_recommendation", "$.approval_recommendation", "string"),
]


def brand_sentiment_flat(results: DataFrame) -> DataFrame:
    """One row per stored sentiment result and detected brand."""
    d = decoded(results, "brand_sentiment_results").select("file_path", "file_name", "payload", "analyzed_at")
    d = typed_fields(d, "payload", SENTIMENT_FIELDS)
    d = typed_fields(_explode(d, "__items", "b"), "b", BRAND_FIELDS)
    return d.select(
        "file_path", "file_name", "primary_brand", "overall_sentiment", "sentiment_confidence",
        "competitive_positioning", "target_audience", "content_category", "detected_brand",
        "brand_specific_sentiment", "brand_role", "screen_time_pct", "analyzed_at",
    )


def content_safety_summary(results: DataFrame) -> DataFrame:
    """One typed row per stored moderation result; failed rows keep NULLs."""
    d = decoded(results, "moderation_results").select("file_path", "file_name", "payload", "analyzed_at")
    d = typed_fields(d, "payload", SAFETY_FIELDS)
    return d.select(
        "file_path", "file_name", "safety_rating", "harmful_detected", "age_rating", "moderation_action",
        "violence_level", "sexual_content_level", "hate_speech_level", "profanity_level",
        "youtube_safe", "tiktok_safe", "instagram_safe", "analyzed_at",
    )


def compliance_dashboard(results: DataFrame) -> DataFrame:
    """One typed row per stored sponsorship-compliance result."""
    d = decoded(results, "compliance_results").select("file_path", "file_name", "payload", "analyzed_at")
    d = typed_fields(d, "payload", COMPLIANCE_FIELDS)
    return d.select(
        "file_path", "file_name", "placement_quality", "messaging_alignment", "tone_fit",
        "disclosure_present", "ftc_compliant", "brand_safety_score", "approval_recommendation", "analyzed_at",
    )


def brand_mentions_flat(audio: DataFrame | None, video: DataFrame | None) -> DataFrame:
    """One row per spoken brand mention in audio and video transcripts."""
    parts = []
    for media, df in (("audio", audio), ("video", video)):
        if df is None:
            continue
        d = decoded(df, f"{media}_brand_mentions").select(
            F.lit(media).alias("media"), "file_path", "file_name", "payload", "transcribed_at"
        )
        d = typed_fields(d, "payload", [("__items", "$.brand_mentions", "array")])
        d = typed_fields(_explode(d, "__items", "m"), "m", [
            ("brand_name", "$.brand_name", "string"),
            ("sentiment", "$.sentiment", "string"),
            ("mention_type", "$.mention_type", "string"),
            ("mention_context", "$.mention_context", "string"),
            ("product_category", "$.product_category", "string"),
            ("mention_count", "$.mention_count", "double"),
        ])
        parts.append(d.select(
            "media", "file_path", "file_name", "brand_name", "sentiment", "mention_type",
            "mention_context", "product_category", "mention_count", "transcribed_at",
        ))
    return _union(parts)


def trend_products_flat(results: DataFrame) -> DataFrame:
    """One row per product seen in use in an analysed video."""
    d = decoded(results, "product_trend_results").select("file_path", "payload", "analyzed_at")
    d = typed_fields(d, "payload", [("__items", "$.products_identified", "array")])
    d = typed_fields(_explode(d, "__items", "e"), "e", [
        ("product_name", "$.product_name", "string"),
        ("category", "$.category", "string"),
        ("brand", "$.brand", "string"),
        ("usage_context", "$.usage_context", "string"),
        ("is_sponsored", "$.is_sponsored", "boolean"),
        ("novel_use_case", "$.novel_use_case", "boolean"),
        ("novel_use_description", "$.novel_use_description", "string"),
    ])
    return d.select(
        "file_path", "product_name", "category", "brand", "usage_context", "is_sponsored",
        "novel_use_case", "novel_use_description", "analyzed_at",
    )


def emerging_trends_flat(results: DataFrame) -> DataFrame:
    """One row per emerging trend, with the creator's style and age range."""
    d = decoded(results, "product_trend_results").select("file_path", "payload", "analyzed_at")
    d = typed_fields(d, "payload", [
        ("content_style", "$.creator_demographics.content_style", "string"),
        ("estimated_age_range", "$.creator_demographics.estimated_age_range", "string"),
        ("__items", "$.emerging_trends", "array"),
    ])
    d = typed_fields(_explode(d, "__items", "e"), "e", [
        ("trend_name", "$.trend_name", "string"),
        ("trend_category", "$.trend_category", "string"),
        ("confidence", "$.confidence", "string"),
        ("evidence", "$.evidence", "string"),
    ])
    return d.select(
        "file_path", "trend_name", "trend_category", "confidence", "evidence",
        "content_style", "estimated_age_range", "analyzed_at",
    )


def compliance_safety_flags(results: DataFrame) -> DataFrame:
    """One row per brand-safety flag, with the video's recommendation."""
    d = decoded(results, "compliance_results").select("file_path", "payload", "analyzed_at")
    d = typed_fields(d, "payload", [
        ("approval_recommendation", "$.approval_recommendation", "string"),
        ("brand_safety_score", "$.brand_safety_score", "double"),
        ("__items", "$.safety_flags", "array"),
    ])
    d = typed_fields(_explode(d, "__items", "e"), "e", [
        ("flag_type", "$.flag_type", "string"),
        ("severity", "$.severity", "string"),
        ("description", "$.description", "string"),
        ("timestamp_approx", "$.timestamp_approx", "string"),
    ])
    return d.select(
        "file_path", "flag_type", "severity", "description", "timestamp_approx",
        "approval_recommendation", "brand_safety_score", "analyzed_at",
    )


def moderation_flagged_moments(results: DataFrame) -> DataFrame:
    """One row per flagged moment, with the video's moderation action."""
    d = decoded(results, "moderation_results").select("file_path", "payload", "analyzed_at")
    d = typed_fields(d, "payload", [
        ("moderation_action", "$.moderation_action", "string"),
        ("age_rating", "$.age_rating", "string"),
        ("__items", "$.flagged_moments", "array"),
    ])
    d = typed_fields(_explode(d, "__items", "e"), "e", [
        ("timestamp_approx", "$.timestamp_approx", "string"),
        ("category", "$.category", "string"),
        ("severity", "$.severity", "string"),
        ("description", "$.description", "string"),
    ])
    return d.select(
        "file_path", "timestamp_approx", "category", "severity", "description",
        "moderation_action", "age_rating", "analyzed_at",
    )


def usable_transcripts(transcripts: DataFrame, table: str) -> DataFrame:
    """Stored transcripts whose decoded error is NULL, with their text.

    A missing error key, JSON null and an absent (SQL NULL) result pass; any
    error text, and an invalid envelope, drop the row.
    """
    d = decoded(transcripts, table)
    d = d.where(F.col("error").isNull()).select("file_path", "file_name", "payload", "transcribed_at")
    d = typed_fields(d, "payload", [("text", "$.text", "string")])
    return d.select("file_path", "file_name", "text", "transcribed_at")
