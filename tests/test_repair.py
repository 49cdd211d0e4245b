"""Repair of stored documents on hand-made rows, and all rows of the tables against the validation report."""

import datetime as dt
import json

from reelscope.operators import repair
from reelscope.plans import pipeline, queries
from reelscope.sources.tables import read_table, result_schema

TS = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
# A sound document, made up for the test.
SOUND = {
    "primary_brand": "Acme", "overall_sentiment": "positive", "sentiment_confidence": 0.5, "competitive_positioning": "x",
    "brands_detected": [{"brand_name": "Acme", "sentiment": "neutral", "role": "primary", "visibility_types": [], "sentiment_drivers": [],
                         "screen_time_pct": 3}],
    "key_visual_cues": [], "key_audio_cues": [], "target_audience_inferred": "x", "content_category": "x", "extra": " Positive ",
}


def repaired(spark, docs):
    schema = result_schema("brand_sentiment_results")
    rows = [(f"{i:02d}", "n", TS, d if d is None or isinstance(d, str) else json.dumps(d), TS) for i, d in enumerate(docs)]
    found = repair.repaired_payloads(spark.createDataFrame(rows, schema), "brand_sentiment_results").orderBy("file_path").collect()
    return [(r.status, None if r.payload is None else json.loads(r.payload), r.repaired, r.violations) for r in found]


def test_only_the_form_is_mended(spark):
    brand = SOUND["brands_detected"][0]
    docs = [
        SOUND,
        SOUND | {"overall_sentiment": " Very_Positive\n", "sentiment_confidence": "85"},
        SOUND | {"sentiment_confidence": 100, "brands_detected": [brand, brand | {"screen_time_pct": "1.5e1", "role": "PRIMARY"}]},
        SOUND | {"overall_sentiment": "Mixed", "sentiment_confidence": 101},
        SOUND | {"overall_sentiment": "NEUTRAL", "primary_brand": 7},
        SOUND | {"sentiment_confidence": " 5"}, SOUND | {"sentiment_confidence": True}, SOUND | {"sentiment_confidence": "1e999"},
        None, "{broken", {"value": None, "error": "no audio"}, {"structured_output": [{"raw_message": [1]}]},
    ]
    found = repaired(spark, docs)
    wrong = "type:sentiment_confidence"
    assert found == [
        ("clean", SOUND, [], []),
        ("repaired", SOUND | {"overall_sentiment": "very_positive", "sentiment_confidence": 0.85}, ["overall_sentiment", "sentiment_confidence"], []),
        ("repaired", SOUND | {"sentiment_confidence": 1, "brands_detected": [brand, brand | {"screen_time_pct": 15, "role": "primary"}]},
         ["brands_detected[1].role", "brands_detected[1].screen_time_pct", "sentiment_confidence"], []),
        ("quarantined", docs[3], [], ["enum:overall_sentiment"]),
        ("quarantined", docs[4] | {"overall_sentiment": "neutral"}, ["overall_sentiment"], ["type:primary_brand"]),
        *(("quarantined", d, [], [wrong]) for d in docs[5:8]),
        *[("unreadable", None, [], [])] * 3,
        ("quarantined", [1], [], ["type:$"]),
    ]
    again = repaired(spark, [d for _, d, _, _ in found[:8]])
    assert [(d, changed, left) for _, d, changed, left in again] == [(d, [], left) for _, d, _, left in found[:8]]


def test_sound_and_quarantined_documents_are_stored_apart(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    rows = pipeline.repair_result_payloads(spark, root, str(tmp_path))
    counts = {r.status: r["count"] for r in rows.groupBy("status").count().collect()}
    sound, rest = (read_table(spark, f"{tmp_path}/{x}_payloads") for x in ("sound", "quarantined"))
    assert sound.count() == counts["clean"] + counts["repaired"] and rest.count() == counts["quarantined"]
    assert rest.where("size(violations) = 0").count() == 0
    # Whatever validation passes stays sound.
    valid = queries.validate_trend_payloads(spark, root).where("valid").count()
    assert sound.where("source = 'product_trend_results' AND status = 'clean'").count() == valid
