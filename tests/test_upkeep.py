"""Table versions, upkeep jobs and live SQL views, on small tables made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelscope.operators import upkeep
from reelscope.plans import sql_views
from reelscope.session import new_folder
from reelscope.sources import tables as T
from reelscope.sources.tables import CHANGES, LISTING, RESULT_TABLES, append_run, read_table, result_schema, table_path

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def results(spark, name, rows):
    """Rows of a result table from (path, stored text, day)."""
    schema = result_schema(name)
    made = [{"file_path": p, "file_name": p.rsplit("/", 1)[-1], "ingested_at": T0, schema.names[-2]: text,
             schema.names[-1]: T0 + dt.timedelta(days=day)} for p, text, day in rows]
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in made], schema)


def rows_of(spark, table, name):
    return Counter((r[0], r[-2]) for r in read_table(spark, table, result_schema(name)).collect())


def test_readers_see_a_rewrite_only_when_it_is_published(spark, monkeypatch):
    table = new_folder(spark, "versions") + "/numbers"
    for _ in range(2):
        append_run(spark.range(3), table)
    runs, publish = T.current_runs(spark, table), T.versions_path
    monkeypatch.setattr(T, "versions_path", lambda _: 1 / 0)  # stops after the rows are written
    with pytest.raises(ZeroDivisionError):
        T.replace_runs(spark.range(5), table, runs)
    monkeypatch.setattr(T, "versions_path", publish)
    before = read_table(spark, table)
    assert before.count() == 6
    T.replace_runs(spark.range(5), table, runs)
    append_run(spark.range(1), table)
    assert read_table(spark, table).count() == 6 and sorted(r.id for r in read_table(spark, table).collect()) == [0, 0, 1, 2, 3, 4]
    assert before.count() == 6  # a reader of the old state keeps it


def test_compaction_drops_copies_only(spark):
    tables = new_folder(spark, "compact")
    name = "moderation_results"
    rows = [("a.mp4", "{}", 1), ("a.mp4", "{ }", 1), ("b.mp4", None, 1), ("c.mp4", "{}", 1)]
    for part in (rows, rows[:1], rows[2:3], rows[2:3]):
        append_run(results(spark, name, part), f"{tables}/{name}")
    expected = [Counter({name: 1}), (7, 4, 2, 3), (4, 4, 0, 3)]
    for state in expected[1:]:
        found = {r.target: tuple(r)[1:] for r in upkeep.compact_result_tables(spark, tables).collect()}
        assert found.pop(name) == state and set(found) == set(RESULT_TABLES) - {name} and set(found.values()) == {(0, 0, 0, 0)}
        assert rows_of(spark, f"{tables}/{name}", name) == Counter((p, text) for p, text, _ in rows)
        assert len(T.current_runs(spark, f"{tables}/{name}")) == 1


def purge_tables(spark):
    tables = new_folder(spark, "purge")
    for kind in ("video", "audio"):
        files = spark.createDataFrame([(f"u/{p}", p, p, 1, T0) for p in ("a", "b", "b", "c")], T.catalog_schema(kind))
        append_run(files, f"{tables}/{kind}_catalog")
    for name in RESULT_TABLES:
        append_run(results(spark, name, [("a", "1", 1), ("b", "2", 1), ("b", "2", 1)]), f"{tables}/{name}")
        append_run(results(spark, name, [("c", "3", 1)]), f"{tables}/{name}")
    orphans = spark.createDataFrame([("video", "b", T0), ("audio", "c", T0), ("video", "nowhere", T0)], "stage string, file_path string, deleted_at timestamp")
    expected = {(n, "b", 2) for n in upkeep.STAGE_TABLES["video"]} | {(n, "c", 1) for n in upkeep.STAGE_TABLES["audio"]}
    return tables, orphans, expected


def assert_purged(spark, tables):
    for stage, path in (("video", "b"), ("audio", "c")):
        for name in upkeep.STAGE_TABLES[stage]:
            found = Counter(r.file_path for r in read_table(spark, f"{tables}/{name}").collect())
            assert found == Counter({"a": 1, "b": 2, "c": 1}) - Counter({path: 2})


def test_purge_erases_deleted_files_of_their_stage(spark):
    tables, orphans, expected = purge_tables(spark)
    assert {(r.target, r.file_path, r.rows_removed) for r in upkeep.purge_deleted_media(spark, orphans, tables).collect()} == expected
    assert_purged(spark, tables)
    assert upkeep.purge_deleted_media(spark, orphans, tables).count() == 0


def test_purge_that_was_cut_off_is_completed(spark, monkeypatch):
    tables, orphans, expected = purge_tables(spark)
    left = iter([True, True, True])

    def stops(*args):
        next(left)
        T.replace_keys(*args)

    monkeypatch.setattr(upkeep, "replace_keys", stops)
    with pytest.raises(StopIteration):
        upkeep.purge_deleted_media(spark, orphans, tables)
    monkeypatch.undo()
    assert {(r.target, r.file_path, r.rows_removed) for r in upkeep.purge_deleted_media(spark, orphans, tables).collect()} == expected
    assert_purged(spark, tables)


def test_published_names_show_later_rows_and_rewrites(spark):
    root = new_folder(spark, "published")
    files = [("u/a", "video", "c/a.mp4"), ("u/s", "audio", "s.mp3")]
    spark.createDataFrame([(*f, 1, T0, None, "e") for f in files], LISTING).write.parquet(table_path(root, "stage_listing"))
    feed = [(1, "video", "c/b.mp4", 1, T0, None, "INSERT", False, T0), (2, "video", "c/x.mp4", 1, T0, None, "DELETE", False, T0)]
    spark.createDataFrame(feed, CHANGES).write.parquet(table_path(root, "stage_changes"))
    doc = json.dumps({"overall_sentiment": "positive", "brands_detected": [{"brand_name": "Acme"}]})
    for name in RESULT_TABLES:
        append_run(results(spark, name, [("c/a.mp4", doc, 1)]), table_path(root, name))
    names = sql_views.publish_sql_views(spark, root)
    states = [sql_views.view_state(spark, names).collect()]
    for name in RESULT_TABLES:
        append_run(results(spark, name, [("c/a.mp4", doc, 2), ("c/a.mp4", doc, 2)]), table_path(root, name))
    states.append(sql_views.view_state(spark, [n.upper() for n in names]).collect())
    for name in RESULT_TABLES:
        upkeep.compact_table(spark, table_path(root, name), name)
    states.append(sql_views.view_state(spark, names).collect())
    assert len(names) == 12
    for rows, day, state in zip((1, 3, 2), (1, 2, 2), states):
        assert {(r.name.lower(), r.rows) for r in state} == {(n, 2 if n == "video_full_intelligence" else rows) for n in names}
        assert {r.latest.replace(tzinfo=dt.timezone.utc) for r in state} == {T0 + dt.timedelta(days=day)}


def test_combined_view_takes_the_latest_row_of_each_analysis(spark):
    root = new_folder(spark, "combined")
    spark.createDataFrame([(f"u/{p}", "video", p, 1, T0, None, "e") for p in ("c/a.mp4", "c/b.mp4")], LISTING).write.parquet(table_path(root, "stage_listing"))
    spark.createDataFrame([], CHANGES).write.parquet(table_path(root, "stage_changes"))
    stored = {
        "brand_sentiment_results": [("c/a.mp4", '{"x":1}', 1), ("c/a.mp4", '{"x":3}', 2), ("c/a.mp4", '{"x":2}', 2), ("c/a.mp4", None, 2)],
        "product_trend_results": [("c/a.mp4", '{"value":null,"error":"no"}', 1)],
        "moderation_results": [("c/gone.mp4", "{}", 1)],
        "video_transcriptions": [("c/b.mp4", '{"value":"{\\"text\\":\\"t\\"}","error":null}', 3)],
    }
    for name, rows in stored.items():
        append_run(results(spark, name, rows), table_path(root, name))
    found = {r.file_path: r for r in sql_views.register_view(spark, root, "video_full_intelligence").collect()}
    a, b = found.pop("c/a.mp4"), found.pop("c/b.mp4")
    assert not found and a.file_name == "a.mp4" and len(a) == 17
    assert (a.brand_sentiment_json, a.sentiment_error) == ('{"x":2}', None) and (a.trend_json, a.trend_error) == (None, "no")
    assert json.loads(b.transcription_result) == {"text": "t"} and b.transcribed_at.day == 4
    assert a.moderation_json is None and a.compliance_analyzed_at is None and b.sentiment_analyzed_at is None
