"""Catalogs, incremental analyses, media preparation and streams."""

import datetime as dt
import json
import os
import shutil
import wave

import pytest
from pyspark.sql import functions as F

from reelscope.functions.text import brand_key, encode_path, storable_name
from reelscope.operators import prepare
from reelscope.plans import pipeline as P
from reelscope.plans.sql_views import register_view
from reelscope.session import new_folder
from reelscope.sources.catalog import current_catalog, synced_catalog
from reelscope.sources.listing import scan_files
from reelscope.sources.tables import (
    CHANGES, LISTING, PROBES, append_run, result_schema, table_path,
)

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
ROOT = "https://files.example.invalid/video/"
MIB = 1024 * 1024


def listing(spark, rows):
    data = [(ROOT + p, "video", p, size, T0 + dt.timedelta(hours=i), None, "etag") for i, (p, size) in enumerate(rows)]
    return spark.createDataFrame(data, LISTING)


def changes(spark, rows):
    data = [(cid, "video", p, size, T0 + dt.timedelta(days=cid), None, action, upd, T0 + dt.timedelta(days=cid))
            for cid, p, size, action, upd in rows]
    return spark.createDataFrame(data, CHANGES)


def test_uri_encoding_matches_listing(spark):
    p = "a b/smörgåsbord (2)_x~y*.mp4"
    enc = spark.range(1).select(encode_path(F.lit(p)).alias("e")).first().e
    assert enc == "a%20b/sm%C3%B6rg%C3%A5sbord%20%282%29_x~y%2A.mp4"


def test_deletes_are_not_applied_and_latest_version_wins(spark):
    lst = listing(spark, [("c/a.mp4", 10)])
    ch = changes(spark, [(1, "c/a.mp4", 10, "DELETE", False), (2, "c/b.mp4", 5, "INSERT", False),
                         (2, "c/b.mp4", 5, "INSERT", False), (3, "c/b.mp4", 7, "INSERT", True)])
    cat = synced_catalog(lst, ch, "video")
    assert cat.count() == 3  # snapshot row + two distinct inserts; the delete is ignored
    cur = {r.file_path: r.file_size_bytes for r in current_catalog(cat, "video").collect()}
    assert cur == {"c/a.mp4": 10, "c/b.mp4": 7}


def test_brand_key_folds_case_padding_and_accents(spark):
    names = [" Café ", "CAFÉ", "café", None, "  "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r.k for r in df.select(brand_key(F.col("n")).alias("k")).collect()]
    assert keys[:3] == ["café"] * 3 and keys[3] is None and keys[4] is None


def test_analysis_runs_once_and_stores_failures(spark, backend):
    tables = new_folder(spark, "analysis-test")
    lst = listing(spark, [("c/small.mp4", 10 * MIB), ("c/none.mp4", None), ("c/empty.mp4", 0)])
    cat = current_catalog(synced_catalog(lst, changes(spark, []), "video"), "video")
    first = P.analyze(spark, "sentiment", cat, tables, backend)
    assert first.calls == 3
    rows = {r.file_path: json.loads(r.brand_sentiment_json) for r in first.rows.collect()}
    assert rows["c/small.mp4"]["error"] is None and rows["c/small.mp4"]["value"]["primary_brand"]
    assert rows["c/empty.mp4"]["value"] is None and rows["c/empty.mp4"]["error"]
    assert len({r.analyzed_at for r in first.rows.collect()}) == 1
    again = P.analyze(spark, "sentiment", cat, tables, backend)
    assert again.calls == 0 and again.rows.count() == 0


def test_mentions_only_for_usable_transcripts(spark, backend):
    tables = new_folder(spark, "mentions-test")
    lst = listing(spark, [("c/a.mp4", MIB), ("c/b.mp4", 0)])
    cat = current_catalog(synced_catalog(lst, changes(spark, []), "video"), "video")
    t = P.transcribe(spark, "video", cat, tables, backend)
    assert t.calls == 2
    m = P.mentions(spark, "video", tables, backend)
    assert [r.file_path for r in m.rows.collect()] == ["c/a.mp4"]  # the failed transcript gets no row
    assert P.mentions(spark, "video", tables, backend).calls == 0


def probes(spark, rows):
    return spark.createDataFrame(rows, PROBES)


def test_chunk_plan(spark):
    L = prepare.COMPLETION_LIMIT
    p = probes(spark, [("r/exact.mp4", L, 100.0, "aac", None), ("r/over.mp4", L + 1, 100.0, "aac", None),
                       ("r/big.mp4", 250 * MIB, 600.0, "aac", None), ("r/zero.mp4", 2 * L, 0.0, "aac", None),
                       ("r/bad.mp4", 10, None, None, "probe failed")])
    plan = prepare.plan_chunks(p).collect()
    by = {}
    for r in plan:
        by.setdefault(r.file_path, []).append(r)
    assert [r.status for r in by["r/exact.mp4"]] == ["whole"]
    assert len(by["r/over.mp4"]) == 2
    big = sorted(by["r/big.mp4"], key=lambda r: r.chunk_index)
    assert round(big[0].segment_s, 6) == 228.0 and [r.chunk_name for r in big] == [
        "big_chunk_000.mp4", "big_chunk_001.mp4", "big_chunk_002.mp4"]
    assert big[-1].end_s == 600.0 and big[1].start_s == big[0].end_s
    assert [r.status for r in by["r/zero.mp4"]] == ["error"] and [r.status for r in by["r/bad.mp4"]] == ["error"]
    m = {r.file_path: r for r in prepare.chunk_manifest(prepare.plan_chunks(p)).collect()}
    assert set(m) == {"r/over.mp4", "r/big.mp4"} and m["r/big.mp4"].chunks == 3


def test_wav_probe_and_split_round_trip(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    rate = 1000
    for name, seconds in (("long.wav", 30), ("short.wav", 2)):
        with wave.open(str(src / name), "wb") as w:
            w.setnchannels(1)
            w.setsampwidth(2)
            w.setframerate(rate)
            w.writeframes(b"\x01\x00" * rate * seconds)
    (src / "broken.wav").write_bytes(b"not a wav file")  # deliberately corrupt, made up for the test
    files = spark.createDataFrame(
        [(str(src / n), os.path.getsize(src / n)) for n in ("long.wav", "short.wav", "broken.wav")],
        "file_path string, file_size_bytes long")
    probed = prepare.probe_media(files, prepare.WavTool())
    got = {os.path.basename(r.file_path): r for r in probed.collect()}
    assert got["long.wav"].duration_s == 30.0 and got["long.wav"].audio_codec == "pcm_s16le"
    assert got["broken.wav"].error and got["broken.wav"].duration_s is None
    limit = 20_000  # bytes: the 60 kB file must be cut
    plan = prepare.plan_chunks(probed, limit)
    chunks = prepare.split_media(plan, str(tmp_path / "out"), prepare.WavTool(), limit).collect()
    assert chunks and all(c.error is None for c in chunks)
    frames = 0
    for c in chunks:
        with wave.open(c.chunk_file, "rb") as w:
            frames += w.getnframes()
    assert frames == 30 * rate  # the chunks rejoin to the whole file


def test_long_names_in_several_folders_are_split(spark, tmp_path):
    name, rate = "n" * 248 + ".wav", 1000
    for folder, seconds in (("a", 30), ("b", 20)):
        (tmp_path / folder).mkdir()
        with wave.open(str(tmp_path / folder / name), "wb") as w:
            w.setnchannels(1)
            w.setsampwidth(1)
            w.setframerate(rate)
            w.writeframes(b"\x01" * rate * seconds)
    files = spark.createDataFrame([(f"file:{tmp_path}/{folder}/{name}", 30_000) for folder in "ab"], "file_path string, file_size_bytes long")
    out = prepare.prepare_media_uploads(files, str(tmp_path / "out"), prepare.WavTool(), 12_000).collect()
    assert all(r.error is None for r in out)
    assert len({r.chunk_file for r in out}) == len(out)
    for folder, seconds in (("a", 30), ("b", 20)):
        sizes = [r.size_bytes - 44 for r in out if f"/{folder}/" in r.file_path]
        assert sum(sizes) == rate * seconds


def test_encoded_files_of_one_name_stay_apart(spark, tmp_path):
    class Copies(prepare.WavTool):
        def normalize(self, path, out_dir, codec="opus"):
            return shutil.copy(path, out_dir)

    for folder in "ab":
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "x.mp4").write_text(folder)
    rows = probes(spark, [(str(tmp_path / folder / "x.mp4"), 1, 1.0, "aac", None) for folder in "ab"])
    for r in prepare.normalize_audio(rows, str(tmp_path / "out"), Copies()).collect():
        with open(r.output_file) as f:
            assert f.read() == os.path.basename(os.path.dirname(r.file_path))


def test_storable_names_are_short_and_distinct():
    long = [f"{'é' * 150}{k}_chunk_001.mp4" for k in range(2)]
    short = [storable_name(x) for x in [*long, "ü.mp4"]]
    assert len(set(short)) == 3 and short[2] == "ü.mp4"
    assert all(len(x.encode()) <= 255 for x in short) and short[0].endswith("_chunk_001.mp4")


def test_eligibility_reasons(spark):
    p = probes(spark, [("a/x.mov", 10, 60.0, "aac", None), ("a/y.mp3", 800 * MIB, 9000.0, "mp3", None),
                       ("a/z.mp4", 10, 60.0, "pcm_s16le", None)])
    r = {x.file_path: x for x in prepare.check_eligibility(p).collect()}
    assert r["a/x.mov"].reasons == ["audio_codec", "container"] and r["a/x.mov"].complete_ok
    assert r["a/y.mp3"].reasons == ["complete_size", "duration", "transcribe_size"]
    assert r["a/z.mp4"].transcribe_ok and r["a/z.mp4"].kind == "video"


def test_dashboard_view_shows_later_rows(spark):
    root = new_folder(spark, "views-test")
    row = ("c/a.mp4", "a.mp4", '{"moderation_action":"remove"}', T0)
    rows = spark.createDataFrame([row], result_schema("moderation_results"))
    append_run(rows, table_path(root, "moderation_results"))
    register_view(spark, root, "content_safety_summary")
    append_run(rows, table_path(root, "moderation_results"))
    assert [r.moderation_action for r in spark.sql("SELECT * FROM content_safety_summary").collect()] == ["remove"] * 2


def test_listing_holds_every_file(spark, tmp_path):
    names = ["a.mp4", "deep/er/b.mp4", "deep/_hidden", ".dot", "deep/empty file"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else name)
    found = {r.relative_path: r.size for r in scan_files(spark, str(tmp_path)).collect()}
    assert found == {name: 0 if "empty" in name else len(name) for name in names}
    assert scan_files(spark, str(tmp_path), "*.mp4").count() == 2
