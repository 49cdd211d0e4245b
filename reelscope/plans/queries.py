"""Read-only queries over a folder of tables, one function per query.

Every function takes a Spark session and the folder that holds the tables as
``{name}.parquet`` (files or directories), and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import brands, history, metrics, prepare, reports, stage, status, trends, validate, views
from reelscope.functions.contracts import CONTRACTS
from reelscope.functions.text import count_occurrences, nfc_lower, _nfc_lower
from reelscope.sources.catalog import current_catalog, synced_catalog
from reelscope.sources.tables import RESULT_TABLES, read_named


class Tables:
    """Lazy access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getitem__(self, name: str) -> DataFrame:
        return read_named(self.spark, self.root, name)

    def results(self, *names: str) -> dict[str, DataFrame]:
        return {n: self[n] for n in (names or RESULT_TABLES)}

    def catalog(self, kind: str) -> DataFrame:
        """The synced catalog (snapshot plus every INSERT change record)."""
        return synced_catalog(self["stage_listing"], self["stage_changes"], kind)

    def current(self, kind: str) -> DataFrame:
        return current_catalog(self.catalog(kind), kind)


# -- catalogs ---------------------------------------------------------------

def build_video_catalog(spark, root):
    from reelscope.sources.catalog import build_catalog
    return build_catalog(Tables(spark, root)["stage_listing"], "video")


def build_audio_catalog(spark, root):
    from reelscope.sources.catalog import build_catalog
    return build_catalog(Tables(spark, root)["stage_listing"], "audio")


def current_video_catalog(spark, root):
    return Tables(spark, root).current("video")


def current_audio_catalog(spark, root):
    return Tables(spark, root).current("audio")


def catalog_orphans(spark, root):
    t = Tables(spark, root)
    return stage.catalog_orphans(t["stage_listing"], t["stage_changes"])


def duplicate_content_uploads(spark, root):
    t = Tables(spark, root)
    return stage.duplicate_content_uploads(t["stage_listing"], t["stage_changes"])


def stage_usage_by_folder(spark, root):
    t = Tables(spark, root)
    return stage.stage_usage_by_folder(t["stage_listing"], t["stage_changes"])


# -- decoding, views and validation -----------------------------------------

def decode_result_envelopes(spark, root):
    return views.decode_result_envelopes(Tables(spark, root).results())


def brand_sentiment_flat(spark, root):
    return views.brand_sentiment_flat(Tables(spark, root)["brand_sentiment_results"])


def content_safety_summary(spark, root):
    return views.content_safety_summary(Tables(spark, root)["moderation_results"])


def compliance_dashboard(spark, root):
    return views.compliance_dashboard(Tables(spark, root)["compliance_results"])


def result_file_versions(spark, root):
    t = Tables(spark, root)
    return history.result_file_versions(t.catalog("video"), t.results(*status.VIDEO_ANALYSES.values()))


def whole_video_transcripts(spark, root):
    t = Tables(spark, root)
    return status.whole_video_transcripts(t.current("video"), t["video_transcriptions"])


def brand_mentions_flat(spark, root):
    t = Tables(spark, root)
    return views.brand_mentions_flat(t["audio_brand_mentions"], t["video_brand_mentions"])


def trend_products_flat(spark, root):
    return views.trend_products_flat(Tables(spark, root)["product_trend_results"])


def emerging_trends_flat(spark, root):
    return views.emerging_trends_flat(Tables(spark, root)["product_trend_results"])


def compliance_safety_flags(spark, root):
    return views.compliance_safety_flags(Tables(spark, root)["compliance_results"])


def moderation_flagged_moments(spark, root):
    return views.moderation_flagged_moments(Tables(spark, root)["moderation_results"])


def usable_audio_transcripts(spark, root):
    return views.usable_transcripts(Tables(spark, root)["audio_transcriptions"], "audio_transcriptions")


def usable_video_transcripts(spark, root):
    return views.usable_transcripts(Tables(spark, root)["video_transcriptions"], "video_transcriptions")


def _validate(spark, root, table, contract):
    return validate.validate_payloads(Tables(spark, root)[table], table, CONTRACTS[contract])


def validate_sentiment_payloads(spark, root):
    return _validate(spark, root, "brand_sentiment_results", "sentiment")


def validate_trend_payloads(spark, root):
    return _validate(spark, root, "product_trend_results", "trends")


def validate_compliance_payloads(spark, root):
    return _validate(spark, root, "compliance_results", "compliance")


def validate_moderation_payloads(spark, root):
    return _validate(spark, root, "moderation_results", "moderation")


def validate_mention_payloads(spark, root):
    parts = [
        _validate(spark, root, f"{m}_brand_mentions", "mentions").withColumn("media", F.lit(m))
        for m in ("audio", "video")
    ]
    return parts[0].unionByName(parts[1])


# -- dashboard reports ------------------------------------------------------

def top_brands(spark, root, k: int = 20):
    return reports.top_brands(brand_sentiment_flat(spark, root), k)


def moderation_queue(spark, root):
    return reports.moderation_queue(content_safety_summary(spark, root))


def compliance_failures(spark, root):
    return reports.compliance_failures(compliance_dashboard(spark, root))


def headline_kpis(spark, root):
    return reports.headline_kpis(brand_sentiment_flat(spark, root), content_safety_summary(spark, root),
                                 compliance_dashboard(spark, root))


def sentiment_distribution(spark, root):
    return reports.sentiment_distribution(brand_sentiment_flat(spark, root))


def brand_details(spark, root):
    return reports.brand_details(brand_sentiment_flat(spark, root))


def moderation_breakdown(spark, root):
    return reports.moderation_breakdown(content_safety_summary(spark, root))


def platform_suitability(spark, root):
    return reports.platform_suitability(content_safety_summary(spark, root))


def safety_score_histogram(spark, root, lo: float = 1.0, hi: float = 10.0, bins: int = 9):
    return reports.safety_score_histogram(compliance_dashboard(spark, root), lo, hi, bins)


def approval_breakdown(spark, root):
    return reports.approval_breakdown(compliance_dashboard(spark, root))


# -- brand, trend and operations reports -------------------------------------

def brand_mention_summary(spark, root):
    return brands.brand_mention_summary(brand_mentions_flat(spark, root))


def brand_sentiment_by_category(spark, root):
    return brands.brand_sentiment_by_category(brand_sentiment_flat(spark, root))


def brand_competitor_pairs(spark, root):
    return brands.brand_competitor_pairs(Tables(spark, root)["brand_sentiment_results"])


def brand_visual_vs_spoken(spark, root):
    t = Tables(spark, root)
    return brands.brand_visual_vs_spoken(
        t["brand_sentiment_results"], t["video_brand_mentions"],
        views.brand_sentiment_flat(t["brand_sentiment_results"]),
        views.brand_mentions_flat(None, t["video_brand_mentions"]),
    )


def approx_weekly_distinct_brands(spark, root):
    return brands.approx_weekly_distinct_brands(brand_sentiment_flat(spark, root), brand_mentions_flat(spark, root))


def weekly_brand_sentiment(spark, root):
    """Rows that a replayed append stored again count once."""
    t = Tables(spark, root)
    names = ("brand_sentiment_results", "audio_brand_mentions", "video_brand_mentions")
    shown, audio, video = (t[n].distinct() for n in names)
    return brands.weekly_brand_sentiment(views.brand_sentiment_flat(shown), views.brand_mentions_flat(audio, video))


def brand_directory(spark, root):
    return brands.brand_directory(brand_sentiment_flat(spark, root), trend_products_flat(spark, root), brand_mentions_flat(spark, root))


def top_emerging_trends(spark, root, k: int = 20):
    return trends.top_emerging_trends(emerging_trends_flat(spark, root), k)


def campaign_opportunities(spark, root, k: int = 10):
    return trends.campaign_opportunities(Tables(spark, root)["product_trend_results"], k)


def sponsored_disclosure_gaps(spark, root):
    return trends.sponsored_disclosure_gaps(trend_products_flat(spark, root), compliance_dashboard(spark, root))


def analysis_error_summary(spark, root):
    return metrics.analysis_error_summary(decode_result_envelopes(spark, root))


def daily_analysis_throughput(spark, root):
    return metrics.daily_analysis_throughput(decode_result_envelopes(spark, root))


def model_token_usage(spark, root):
    return metrics.model_token_usage(Tables(spark, root).results(
        "brand_sentiment_results", "product_trend_results", "compliance_results", "moderation_results"))


def analysis_latency_percentiles(spark, root):
    t = Tables(spark, root)
    res = {a: (t[tab], "transcribed_at" if a == "transcript" else "analyzed_at")
           for a, tab in status.VIDEO_ANALYSES.items()}
    return metrics.analysis_latency_percentiles(t.catalog("video"), res)


def transcript_keyword_hits(spark, root, term: str = "sponsored"):
    """Stored transcripts (audio and video) containing ``term`` after NFC
    normalisation and lower-casing, with non-overlapping hit counts."""
    if not term:
        raise ValueError("search term must not be empty")
    needle = _nfc_lower(term)
    parts = []
    for m in ("audio", "video"):
        u = views.usable_transcripts(Tables(spark, root)[f"{m}_transcriptions"], f"{m}_transcriptions") \
            .where(F.col("text").isNotNull()).select(F.lit(m).alias("media"), "file_path", "text", "transcribed_at")
        parts.append(u.withColumn("norm", nfc_lower(F.col("text"))))
    return parts[0].unionByName(parts[1]).withColumn("hits", count_occurrences(F.col("norm"), needle)).where(F.col("hits") >= 1) \
        .select("media", "file_path", "hits", "transcribed_at")


# -- per-file status ----------------------------------------------------------

def pending_video_work(spark, root):
    t = Tables(spark, root)
    return status.pending_video_work(t.current("video"), t.results())


def pending_audio_work(spark, root):
    t = Tables(spark, root)
    return status.pending_audio_work(t.current("audio"), t["audio_transcriptions"], t["audio_brand_mentions"])


def file_analysis_status(spark, root):
    t = Tables(spark, root)
    return status.file_analysis_status(t.current("video"), t.results())


def stale_video_results(spark, root):
    t = Tables(spark, root)
    return status.stale_video_results(t.current("video"), t.results())


def publish_ready_videos(spark, root):
    t = Tables(spark, root)
    return status.publish_ready_videos(t.current("video"), t["moderation_results"], t["compliance_results"])


def creator_risk_profile(spark, root):
    t = Tables(spark, root)
    return status.creator_risk_profile(
        t.current("video"), views.content_safety_summary(t["moderation_results"]),
        views.compliance_dashboard(t["compliance_results"]), t["moderation_results"])


def chunk_sentiment_rollup(spark, root):
    t = Tables(spark, root)
    return status.chunk_sentiment_rollup(t.current("video"), t["brand_sentiment_results"],
                                         views.brand_sentiment_flat(t["brand_sentiment_results"]))


def video_full_intelligence(spark, root):
    t = Tables(spark, root)
    return status.video_full_intelligence(t.current("video"), t.results())


# -- media preparation ----------------------------------------------------------

def plan_chunks(spark, root):
    return prepare.plan_chunks(Tables(spark, root)["media_probes"])


def chunk_manifest(spark, root):
    return prepare.chunk_manifest(plan_chunks(spark, root))


def check_eligibility(spark, root, max_duration_s: float = 7200.0):
    return prepare.check_eligibility(Tables(spark, root)["media_probes"], max_duration_s)
