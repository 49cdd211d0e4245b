"""Envelope decoding, typed views and dashboard reports on hand-made rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelscope.functions.contracts import CONTRACTS
from reelscope.functions.envelope import with_decoded
from reelscope.functions.variant import typed_fields
from reelscope.operators import brands, metrics, reports, validate, views
from reelscope.sources.tables import result_schema

TS = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def results(spark, table, docs):
    schema = result_schema(table)
    rows = []
    for i, d in enumerate(docs):
        text = d if (d is None or isinstance(d, str)) else json.dumps(d)
        row = {"file_path": f"p/{i:03d}.mp4", "file_name": f"{i:03d}.mp4", schema.fieldNames()[-2]: text,
               schema.fieldNames()[-1]: TS}
        if "ingested_at" in schema.fieldNames():
            row["ingested_at"] = TS
        rows.append(tuple(row[c] for c in schema.fieldNames()))
    return spark.createDataFrame(rows, schema)


def test_every_envelope_shape(spark):
    # Documents, brand names and the broken texts below are made up for the test.
    doc = {"primary_brand": "Acme"}
    texts = [
        {"structured_output": [{"raw_message": doc}]},
        {"value": json.dumps(doc), "error": None},
        {"value": None, "error": "unsupported audio codec"},
        {"value": doc, "error": None},
        doc,
        json.dumps(json.dumps(doc)),  # a JSON string holding the document
        None,
        "{not json",
        "[1, 2]",
        {"value": "not an object"},
        {"value": None},
    ]
    df = results(spark, "moderation_results", texts)
    out = views.decode_result_envelopes({"moderation_results": df}).orderBy("file_path").collect()
    got = [(r.shape, json.loads(r.payload) if r.payload else None, r.error) for r in out]
    assert got == [
        ("detailed", doc, None),
        ("value_text", doc, None),
        ("error", None, "unsupported audio codec"),
        ("value_object", doc, None),
        ("bare", doc, None),
        ("bare", doc, None),
        ("absent", None, None),
        ("invalid", None, "invalid envelope"),
        ("invalid", None, "invalid envelope"),
        ("invalid", None, "invalid envelope"),
        ("error", None, None),
    ]


def test_json_cast_rules(spark):
    docs = [{"overall_safety_rating": 5, "harmful_content_detected": "true",
             "platform_suitability": {"youtube": 1, "tiktok": "yes", "instagram": False},
             "moderation_action": {"x": 1}}]
    r = views.content_safety_summary(results(spark, "moderation_results", docs)).first()
    assert r.safety_rating == "5"
    assert r.harmful_detected is True
    assert r.youtube_safe is None and r.tiktok_safe is None and r.instagram_safe is False
    assert r.moderation_action is None


def sentiment_docs():
    # Brand names and sentiments are made up for the test.
    return [
        {"brands_detected": [{"brand_name": "Acme", "sentiment": "positive"},
                             {"brand_name": "Bolt", "sentiment": "negative"}]},
        {"brands_detected": [{"brand_name": "Acme", "sentiment": "neutral"}]},
        {"brands_detected": []},
        {"value": None, "error": "boom"},
    ]


def test_flat_top_brands_and_kpis(spark):
    flat = views.brand_sentiment_flat(results(spark, "brand_sentiment_results", sentiment_docs()))
    assert flat.count() == 3
    top = [tuple(r) for r in reports.top_brands(flat).collect()]
    assert top == [("Acme", 2, 1, 50.0), ("Bolt", 1, 0, 0.0)]
    empty_mod = results(spark, "moderation_results", [])
    empty_comp = results(spark, "compliance_results", [])
    k = reports.headline_kpis(flat, views.content_safety_summary(empty_mod), views.compliance_dashboard(empty_comp))
    assert tuple(k.first()) == (2, 33.3, 0, 0)


def test_kpis_on_empty_views_are_zero(spark):
    k = reports.headline_kpis(
        views.brand_sentiment_flat(results(spark, "brand_sentiment_results", [])),
        views.content_safety_summary(results(spark, "moderation_results", [])),
        views.compliance_dashboard(results(spark, "compliance_results", [])),
    )
    assert [tuple(r) for r in k.collect()] == [(0, 0.0, 0, 0)]


@pytest.mark.parametrize("part,whole,pct", [(23, 80, 28.8), (1, 16, 6.3), (1, 3, 33.3), (2, 3, 66.7)])
def test_half_up_percent(spark, part, whole, pct):
    v = spark.range(1).select(reports.pct_half_up(F.lit(part), F.lit(whole)).alias("p")).first().p
    assert v == pct


def test_moderation_queue_order(spark):
    actions = ["approve", "flag_for_review", "remove", "restrict", None]
    mod = results(spark, "moderation_results", [{"moderation_action": a} for a in actions])
    q = reports.moderation_queue(views.content_safety_summary(mod)).orderBy("position").collect()
    assert [(r.position, r.moderation_action) for r in q] == [(1, "remove"), (2, "restrict"), (3, "flag_for_review")]


def test_compliance_failures_nulls_last(spark):
    docs = [{"approval_recommendation": "reject", "brand_safety_score": 2},
            {"approval_recommendation": "approve", "brand_safety_score": 1},
            {"approval_recommendation": "escalate"},
            {"approval_recommendation": "approve_with_edits", "brand_safety_score": 7}]
    q = reports.compliance_failures(views.compliance_dashboard(results(spark, "compliance_results", docs)))
    got = [r.approval_recommendation for r in q.orderBy("position").collect()]
    assert got == ["reject", "approve_with_edits", "escalate"]


def test_platform_suitability_null_is_unsafe(spark):
    docs = [{"platform_suitability": {"youtube": True}}, {"platform_suitability": {"youtube": False}}, {}]
    p = reports.platform_suitability(views.content_safety_summary(results(spark, "moderation_results", docs)))
    got = {(r.platform, r.status): r["count"] for r in p.collect()}
    assert got[("youtube", "safe")] == 1 and got[("youtube", "unsafe")] == 2
    assert len(got) == 6


def test_histogram_top_edge_and_empty_bins(spark):
    docs = [{"brand_safety_score": s} for s in (1, 1.5, 10, 11, None)]
    h = reports.safety_score_histogram(views.compliance_dashboard(results(spark, "compliance_results", docs)))
    counts = {r.bin: r["count"] for r in h.collect()}
    assert counts == {0: 2, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 1}


def test_validation_codes(spark):
    mod = results(spark, "moderation_results", [{}])
    assert validate.validate_payloads(mod, "moderation_results", CONTRACTS["moderation"]).first().valid
    sent = results(spark, "brand_sentiment_results", [
        {}, {"primary_brand": 1, "overall_sentiment": "Mixed", "sentiment_confidence": "0.5",
             "brands_detected": [{"brand_name": "A", "sentiment": "positive", "role": "primary",
                                  "visibility_types": [], "sentiment_drivers": [3]}],
             "competitive_positioning": "x", "key_visual_cues": [], "key_audio_cues": None,
             "target_audience_inferred": "y", "content_category": "z"}])
    rows = validate.validate_payloads(sent, "brand_sentiment_results", CONTRACTS["sentiment"]) \
        .orderBy("file_path").collect()
    assert rows[0].violation_count == 9 and all(v.startswith("missing:") for v in rows[0].violations)
    assert rows[1].violations == ["enum:overall_sentiment", "type:brands_detected[0].sentiment_drivers[0]",
                                  "type:key_audio_cues", "type:primary_brand", "type:sentiment_confidence"]


def test_usable_transcripts_gate(spark):
    texts = [{"value": json.dumps({"text": "hi"})}, {"value": json.dumps({"text": "a"}), "error": None},
             {"value": None, "error": "x"}, None]
    u = views.usable_transcripts(results(spark, "audio_transcriptions", texts), "audio_transcriptions")
    assert sorted((r.file_path, r.text) for r in u.collect()) == [("p/000.mp4", "hi"), ("p/001.mp4", "a"),
                                                                  ("p/003.mp4", None)]


def test_text_counts_only_as_whole_json(spark):
    texts = {'{"a":1} xyz': "invalid", '{"a":1},5': "invalid", '{"a":1,"a":2}': "invalid", '"{\\"a\\":1} x"': "invalid",
             '"{\\"a\\":1}"': "bare", ' {"a":1}\n': "bare", '{"value":"{} 1","error":null}': "invalid", "": "invalid"}
    found = with_decoded(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    assert {r.t: r.shape for r in found} == texts


def test_text_casts_only_in_its_json_form(spark):
    doubles = {"1.5": 1.5, "-2e3": -2000.0, "1.5d": None, "NaN": None, " 1": None, "01": None, "7\n": None}
    booleans = {"true": True, "false": False, " TRUE ": None, "yes": None}
    rows = [(json.dumps({"x": x}), x) for x in [*doubles, *booleans]]
    df = spark.createDataFrame(rows, "t string, x string").select("x", F.parse_json("t").alias("v"))
    found = typed_fields(df, "v", [("d", "$.x", "double"), ("b", "$.x", "boolean")]).collect()
    assert {r.x: r.d for r in found if r.x in doubles} == doubles
    assert {r.x: r.b for r in found if r.x in booleans} == booleans


def test_error_summary_shares_count_all_rows_of_a_source(spark):
    later = TS + dt.timedelta(days=1)
    rows = [("a", "p", "no", TS), ("a", "p", "no", later), ("a", "q", None, TS), ("a", "r", "late", TS), ("b", "p", None, TS)]
    df = spark.createDataFrame(rows, "source string, file_path string, error string, stored_at timestamp")
    found = {(r.source, r.error): (r.failed_rows, r.failed_paths, r.share) for r in metrics.analysis_error_summary(df).collect()}
    assert found == {("a", "no"): (2, 1, 0.5), ("a", "late"): (1, 1, 0.25)}


def brand_frames(spark):
    # Brands, paths and sentiments are made up for the test.
    week = dt.timedelta(days=7)
    shown = [("a", "Caf\u00e9", "positive", TS), ("a", " cafe\u0301", "negative", TS), ("b", "CAF\u00c9", "positive", TS + week), ("b", " ", "positive", TS)]
    spoken = [("audio", "a", "Caf\u00e9", None, TS), ("video", "a", "caf\u00e9", "negative", TS + 3 * week), ("video", "a", None, "positive", TS)]
    return (spark.createDataFrame(shown, "file_path string, detected_brand string, brand_specific_sentiment string, analyzed_at timestamp"),
            spark.createDataFrame([("a", "Bolt", TS)], "file_path string, brand string, analyzed_at timestamp"),
            spark.createDataFrame(spoken, "media string, file_path string, brand_name string, sentiment string, transcribed_at timestamp"))


def test_weekly_sentiment_changes_only_from_the_week_before(spark):
    shown, _, spoken = brand_frames(spark)
    found = brands.weekly_brand_sentiment(shown, spoken).orderBy("week_start").collect()
    assert [tuple(r)[2:] for r in found] == [(2, 1, 1, 1, 0.0, None), (1, 0, 1, 0, 1.0, 1.0), (0, 1, 0, 1, -1.0, None)]


def test_brand_directory_keeps_every_variant(spark):
    bolt, cafe = brands.brand_directory(*brand_frames(spark)).orderBy("brand_key").collect()
    assert tuple(bolt)[:6] == ("bolt", "Bolt", ["Bolt"], 0, 1, 0)
    assert tuple(cafe)[:6] == ("caf\u00e9", "Caf\u00e9", [" cafe\u0301", "CAF\u00c9", "Caf\u00e9", "caf\u00e9"], 2, 0, 2)


def test_token_usage_counts_each_call_once(spark):
    # Models and token numbers are made up for the test.
    def call(prompt, completion, model="m"):
        return {"model": model, "usage": {"prompt_tokens": prompt, "completion_tokens": completion}}

    docs = [call(5, 7), json.dumps(json.dumps(call(1, 0))), call(5, "7"), call(-1, 2), call(1.5, 2), call(3, None), call(4, 4, 9), None, "{no"]
    df = results(spark, "moderation_results", docs)
    found = metrics.model_token_usage({"moderation_results": df.union(df)}).collect()
    assert {tuple(r) for r in found} == {
        ("moderation_results", TS.date(), "m", 6, 2, 6, 7), ("moderation_results", TS.date(), None, 3, 1, 4, 4)}
