"""Reports over one small folder of tables, against values worked out by hand."""

import datetime as dt
import json

import pytest

from reelscope.plans import queries as q
from reelscope.sources.tables import LISTING, result_schema, table_path

DAY = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
LATER = DAY + dt.timedelta(days=1)


def brand(name, sentiment="positive", role="primary"):
    return {"brand_name": name, "sentiment": sentiment, "role": role}


def trend(name, confidence="high", category="lifestyle"):
    return {"trend_name": name, "confidence": confidence, "trend_category": category}


def reviewed(approval, disclosed=None, ftc=None, score=None):
    return {"approval_recommendation": approval, "brand_safety_score": score,
            "disclosure_compliance": {"disclosure_present": disclosed, "ftc_compliant": ftc}}


def moderated(action, *platforms):
    return {"moderation_action": action, "platform_suitability": {p: True for p in platforms}}


# File names and model answers are made up for the tests.
FILES = ["ann/a.mp4", "ann/b.mp4", "bob/c.mp4", "d.mp4", "bob/e_chunk_000.mp4", "bob/e_chunk_001.mp4", "bob/e_chunk_01.mp4"]
ANSWERS = {
    "brand_sentiment_results": [
        ("ann/a.mp4", {"overall_sentiment": "positive", "content_category": "food", "brands_detected": [brand("Acme"), brand(" ACME ", "negative"), brand("Zed")]}),
        ("ann/b.mp4", {"content_category": None, "brands_detected": [brand("Acme", "Mixed"), brand(" ")]}),
        ("bob/e_chunk_000.mp4", {"overall_sentiment": "neutral", "content_category": "food", "brands_detected": [brand("Zed", "neutral")]}),
        ("bob/e_chunk_001.mp4", {"value": None, "error": "too dark"}),
    ],
    "video_brand_mentions": [("ann/a.mp4", {"brand_mentions": [{"brand_name": "zed"}, {"brand_name": "Café"}]}), ("d.mp4", {"brand_mentions": []})],
    "product_trend_results": [
        ("ann/a.mp4", {"campaign_opportunity_score": "7", "creator_demographics": {"content_style": "vlog"}, "campaign_angle_suggestion": "x",
                       "emerging_trends": [trend("Thrift"), trend("thrift ", "low", "cultural")],
                       "products_identified": [{"product_name": "Pan", "is_sponsored": True}, {"product_name": "Cup", "is_sponsored": False}]}),
        ("ann/a.mp4", {"campaign_opportunity_score": 6, "creator_demographics": {"content_style": "vlog"}}),
        ("ann/b.mp4", {"campaign_opportunity_score": 9, "creator_demographics": {"content_style": "vlog"}, "emerging_trends": [trend("Thrift", "High"), trend("Run")],
                       "products_identified": [{"product_name": "Pen", "is_sponsored": True}]}),
        ("bob/c.mp4", {"campaign_opportunity_score": 1, "products_identified": [{"product_name": "Hat", "is_sponsored": True}]}),
    ],
    "compliance_results": [
        ("ann/a.mp4", reviewed("approve", False, True, 8)), ("ann/b.mp4", reviewed("reject", True, True, 3)), ("ann/b.mp4", reviewed("approve", False, False)),
        ("bob/c.mp4", reviewed("approve", None, True)), ("d.mp4", reviewed("approve", True, True, 9)),
    ],
    "moderation_results": [
        ("ann/a.mp4", moderated("approve", "youtube", "tiktok")), ("ann/a.mp4", moderated("approve", "youtube", "facebook")),
        ("ann/b.mp4", moderated("remove")), ("bob/c.mp4", moderated("approve")), ("bob/c.mp4", moderated("Approve")),
        ("d.mp4", {"value": None, "error": "no frames"}),
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    listing = [(f"@video/{f}", "video", f, 1, DAY, None, f) for f in FILES]
    spark.createDataFrame(listing, LISTING).write.parquet(table_path(folder, "stage_listing"))
    for table, rows in ANSWERS.items():
        schema = result_schema(table)
        ingested = [DAY] * ("ingested_at" in schema.names)
        rows = [(f, f.split("/")[-1], *ingested, json.dumps(answer), LATER if i == 1 else DAY) for i, (f, answer) in enumerate(rows)]
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, table))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ready_videos_need_every_review_to_approve(spark, root):
    assert rows(q.publish_ready_videos(spark, root)) == [("ann/a.mp4", "a.mp4", ["youtube"])]


def test_risk_by_folder(spark, root):
    assert rows(q.creator_risk_profile(spark, root)) == [
        ("", 1, 0, 0, 0, 9.0), ("ann", 2, 2, 1, 1, 5.5), ("bob", 4, 1, 0, 0, None)]


def test_chunks_roll_up_to_their_source(spark, root):
    assert rows(q.chunk_sentiment_rollup(spark, root)) == [("bob/e", 2, 1, ["Zed"], ["neutral"])]


def test_gaps_are_sponsored_and_assessed_but_never_disclosed(spark, root):
    assert rows(q.sponsored_disclosure_gaps(spark, root)) == [("ann/a.mp4", ["Pan"], True)]


def test_brands_seen_and_spoken(spark, root):
    assert rows(q.brand_visual_vs_spoken(spark, root)) == [
        ("ann/a.mp4", "acme", True, False), ("ann/a.mp4", "café", False, True), ("ann/a.mp4", "zed", True, True)]


def test_brand_sentiment_in_each_category(spark, root):
    assert rows(q.brand_sentiment_by_category(spark, root)) == [
        ("food", "acme", 2, 1, 0, 1, 1), ("food", "zed", 2, 1, 1, 0, 2), (None, "acme", 1, 0, 0, 0, 1)]


def test_most_widespread_trends(spark, root):
    found = [tuple(r) for r in q.top_emerging_trends(spark, root).collect()]
    assert found == [("thrift", 2, 3, 1, 0, 1, ["cultural", "lifestyle"]), ("run", 1, 1, 1, 0, 0, ["lifestyle"])]
    assert [tuple(r) for r in q.top_emerging_trends(spark, root, 1).collect()] == found[:1]


def test_best_campaign_prospects_of_each_style(spark, root):
    assert rows(q.campaign_opportunities(spark, root)) == [
        ("vlog", 1, "ann/b.mp4", 9.0, None), ("vlog", 2, "ann/a.mp4", 7.0, "x"), (None, 1, "bob/c.mp4", 1.0, None)]
    assert len(rows(q.campaign_opportunities(spark, root, 1))) == 2


def test_throughput_by_day_and_table(spark, root):
    found = {(r.source, r.day.day): (r.rows, r.failed, r.paths) for r in q.daily_analysis_throughput(spark, root).collect()}
    assert found["moderation_results", 1] == (5, 1, 4) and found["moderation_results", 2] == (1, 0, 1)
    assert found["brand_sentiment_results", 1] == (3, 1, 3) and len(found) == 10
