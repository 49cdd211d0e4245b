"""Searches, summaries, histories and alerts over stored results, on rows made up for the tests."""

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from reelscope.functions import text
from reelscope.functions.contracts import CONTRACTS
from reelscope.operators import history, reach, reports, status, transcript_index, validate
from reelscope.session import new_folder
from reelscope.sources.tables import CHANGES, LISTING, catalog_schema, read_table, result_schema
from reelscope.streaming import alerts

T0 = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def results(spark, name, rows):
    """Rows of a result table from (path, document, hours after T0)."""
    schema = result_schema(name)
    made = [{"file_path": p, "file_name": p, "ingested_at": T0, schema.names[-2]: doc if isinstance(doc, str) or doc is None else json.dumps(doc),
             schema.names[-1]: T0 + h * HOUR} for p, doc, h in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in made], schema)


def times(row):
    return [round((x.replace(tzinfo=dt.timezone.utc) - T0) / HOUR) if isinstance(x, dt.datetime) else x for x in row]


def test_results_name_the_version_that_they_judged(spark):
    versions = [("a", 10, 0), ("a", 20, 0), ("a", 30, 5), ("a", 40, 50), ("b", 1, 9)]
    catalog = spark.createDataFrame([(p, p, p, size, T0 + h * HOUR) for p, size, h in versions], catalog_schema("video"))
    empty = {t: results(spark, t, []) for t in status.VIDEO_ANALYSES.values()}
    rows = [("a", "{}", h) for h in (-1, 0, 4, 5, 5, 30, 51)] + [("b", "{}", 8), ("gone", "{}", 1)]
    found = history.result_file_versions(catalog, {**empty, "moderation_results": results(spark, "moderation_results", rows)}).collect()
    assert {r.analysis for r in found} == {"moderation"}
    assert sorted(times(r)[1:] for r in found) == [
        ["a", -1, None, None, None, 0, 3], ["a", 0, 1, 0, 20, 5, 2], ["a", 4, 1, 0, 20, 5, 2], ["a", 5, 2, 5, 30, 50, 1],
        ["a", 30, 2, 5, 30, 50, 1], ["a", 51, 3, 50, 40, None, 0], ["b", 8, None, None, None, 9, 1], ["gone", 1, None, None, None, None, 0]]


def test_search_finds_new_transcripts_and_forgets_replaced_ones(spark):
    index = new_folder(spark, "index")
    schema = "media string, file_path string, text string, transcribed_at timestamp"

    def add(*rows):
        return transcript_index.add_transcripts(spark, spark.createDataFrame([(*r, T0) for r in rows], schema), index)

    def found(query):
        return [(r.media, r.file_path) for r in transcript_index.search(spark, index, [query], 2).orderBy("rank").collect()]

    first = [("audio", "a", "Café blue"), ("video", "a", "blue blue sky"), ("video", "n", None)]
    assert add(*first) == 2 and add(*first) == 0
    assert found("CAFÉ") == [("audio", "a")] and found("blue") == [("video", "a"), ("audio", "a")] and found("none") == []
    assert transcript_index.add_transcripts(spark, spark.createDataFrame([("audio", "a", "red", T0 + HOUR), ("video", "c", "blue", T0)], schema), index) == 2
    assert found("café") == [] and found("blue") == [("video", "c"), ("video", "a")]


def test_brand_reach_counts_files_once_in_any_period(spark):
    def brands(name, items, rows):
        return results(spark, name, [(p, {items: [{"brand_name": b}]}, 24 * day) for p, b, day in rows])

    shown = brands("brand_sentiment_results", "brands_detected", [("v1", "Acme", 0), ("v1", " acme", 1), ("v2", "ACME", 3), ("v3", " ", 0)])
    audio = brands("audio_brand_mentions", "brand_mentions", [("v1", "Acme", 0), ("s", "Zed", 3)])
    video = brands("video_brand_mentions", "brand_mentions", [("v1", "Acme", 1), ("v9", "Acme", 2)])
    days, first = new_folder(spark, "reach"), T0.date()
    for until in (2, 2, 9):
        reach.add_days(spark, shown, audio, video, days, first + dt.timedelta(days=until))
    periods = [(first, first), (first, first + dt.timedelta(days=5))]
    found = reach.brand_reach(read_table(spark, days, reach.SUMMARY), periods).collect()
    assert {(r.period_end.day, *r[2:]) for r in found} == {(1, "acme", 2, 1, 1, 0), (6, "acme", 4, 2, 3, 1), (6, "zed", 1, 0, 1, 0)}


def test_overdue_alerts_come_once_over_restarts(spark):
    work = new_folder(spark, "overdue")
    listing = spark.createDataFrame([("u", "video", "old", 1, T0, None, "e")], LISTING)

    def land(part, *rows):
        data = [(i, stage, p, 1, T0, None, action, False, T0 + h * HOUR) for i, (stage, p, action, h) in enumerate(rows)]
        spark.createDataFrame(data, CHANGES).write.parquet(f"{work}/feed/{part}")

    def run():
        folders = {a: f"{work}/{t}/*" for a, t in status.VIDEO_ANALYSES.items()}
        rows = alerts.alert_overdue_results(spark, listing, f"{work}/feed/*", folders, f"{work}/state", f"{work}/checkpoint", max_files=1).collect()
        assert len(rows) == len(set(rows))
        return {(r.analysis, r.file_path) for r in rows}

    for table in status.VIDEO_ANALYSES.values():
        results(spark, table, [("old", "{}", 24), ("late", "{}", 26)]).write.parquet(f"{work}/{table}/1")
    land(1, ("video", "late", "INSERT", 3), ("video", "late", "INSERT", 1), ("video", "new", "INSERT", 9), ("audio", "x", "DELETE", 30))
    every = set(status.VIDEO_ANALYSES)
    assert run() == {(a, "late") for a in every}
    land(2, ("audio", "y", "INSERT", 33))
    results(spark, "moderation_results", [("new", None, 10)]).write.parquet(f"{work}/moderation_results/2")
    expected = {(a, "late") for a in every} | {(a, "new") for a in every - {"moderation"}}
    assert run() == expected and run() == expected


def test_whole_transcripts_name_their_gaps(spark):
    names = ["d/a_chunk_000.mp4", "d/a_chunk_001.mp4", "d/b_chunk_000.mp4", "d/b_chunk_002.mp4", "c_chunk_000.mp4", "plain.mp4"]
    catalog = spark.createDataFrame([(n, n, n, 1, T0) for n in names], catalog_schema("video"))
    rows = [(names[1], {"text": "two", "audio_duration": 2}, 0), (names[0], {"text": "old", "audio_duration": 9}, 0), (names[0], {"text": "one", "audio_duration": 1.5}, 1),
            (names[2], {"text": "b"}, 0), (names[3], {"value": None, "error": "no"}, 0), (names[5], {"text": "x"}, 0)]
    found = status.whole_video_transcripts(catalog, results(spark, "video_transcriptions", rows)).collect()
    assert sorted(map(tuple, found)) == [("c", None, [0], None), ("d/a", "one\ntwo", [], 3.5), ("d/b", "b", [1, 2], None)]


def test_status_and_work_lists(spark):
    catalog = spark.createDataFrame([(p, p, p, 1, T0) for p in ("a", "b")], catalog_schema("video"))
    tables = {t: results(spark, t, []) for t in [*status.VIDEO_ANALYSES.values(), "video_brand_mentions"]}
    tables["moderation_results"] = results(spark, "moderation_results", [("a", {"value": None, "error": "no"}, 1), ("b", "{}", 1)])
    tables["video_transcriptions"] = results(spark, "video_transcriptions", [("a", {"text": "t"}, 1)])
    found = {r.file_path: r for r in status.file_analysis_status(catalog, tables).collect()}
    assert (found["a"].moderation, found["b"].moderation, found["a"].transcript, found["a"].mentions, found["b"].mentions) == (
        "failed", "done", "done", "pending", "blocked") and not found["a"].complete
    work = {(r.analysis, r.file_path) for r in status.pending_video_work(catalog, tables).collect()}
    assert work == {(a, p) for a in ("sentiment", "trends", "compliance") for p in "ab"} | {("transcript", "b"), ("mentions", "a")}


def test_distributions_count_values_as_stored(spark):
    rows = spark.createDataFrame([("x",), ("x",), ("X",), (None,)], "v string")
    for report, column, name in ((reports.sentiment_distribution, "brand_specific_sentiment", "sentiment"),
                                 (reports.moderation_breakdown, "moderation_action", "action"),
                                 (reports.approval_breakdown, "approval_recommendation", "recommendation")):
        found = report(rows.withColumnRenamed("v", column))
        assert found.columns == [name, "count"] and {tuple(r) for r in found.collect()} == {("x", 2), ("X", 1)}


def test_contracts_of_trends_compliance_and_mentions(spark):
    cases = {("product_trend_results", "trends"): {"products_identified": "none"}, ("compliance_results", "compliance"): {"brand_safety_score": "7"},
             ("video_brand_mentions", "mentions"): {"brand_mentions": [{"brand_name": 5}]}}
    expected = {"trends": "type:products_identified", "compliance": "type:brand_safety_score", "mentions": "type:brand_mentions[0].brand_name"}
    for (table, contract), doc in cases.items():
        row = validate.validate_payloads(results(spark, table, [("a", doc, 0), ("b", None, 0)]), table, CONTRACTS[contract]).collect()
        assert len(row) == 1 and not row[0].valid and expected[contract] in row[0].violations


def test_normalising_a_batch_of_long_texts_takes_little_python_memory(spark):
    texts = pa.array(["E\u0301" * 10_000 + "\U0001f600"] * 1000)
    tracemalloc.start()
    out = text._nfc_lower_udf.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(out) == 1000 and out[999].as_py() == "\u00e9" * 10_000 + "\U0001f600"
    assert peak < 20_000_000  # all texts at once: over 80 MB


def test_nfc_lower_of_plain_accented_and_missing_texts(spark):
    rows = [(0, "Plain TEXT"), (1, "CAFE\u0301 \u0130"), (2, None), (3, "")]
    got = spark.createDataFrame(rows, "id int, t string").select("id", text.nfc_lower(F.col("t"))).collect()
    assert dict(map(tuple, got)) == {0: "plain text", 1: "caf\u00e9 i\u0307", 2: None, 3: ""}
