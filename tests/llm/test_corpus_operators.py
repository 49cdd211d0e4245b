"""Corpus operators against brute force, round trips and held-out rows, on small rows made up for the tests."""

import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from reelscope.llm import (
    languages, licences, line_overlaps, near_duplicates, packing, quality, secrets, subwords, vector_duplicates,
)
from reelscope.llm.words import word_hashes

ODD = [(900, None), (901, ""), (902, "  \n "), (903, "one"), (None, "no id"), (904, "one"), (904, "one")]
SCHEMA = "doc_id long, text string"


def prose(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return subwords.load_model()


def test_subwords_equal_the_library_and_decode_back(spark, model):
    texts = ["a  b", " lead", "trail ", "▁ x▁", "日本 🙂\n\tq", "<s> é", "x" * 5000, None, ""]
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for r in subwords.decode(subwords.encode(rows, model), model).collect():
        text = texts[r.id] or ""
        assert r.ids == (sp.encode(text) if text else [])
        assert r.decoded == sp.decode(r.ids)
    counts = {r.id: r.n_tokens for r in subwords.count_tokens(rows, model).collect()}
    assert counts == {i: len(sp.encode(t)) if t else 0 for i, t in enumerate(texts)}


def test_bucket_lengths_waste_least():
    draw = random.Random(1)
    lengths = sorted(draw.sample(range(1, 200), 9))
    histogram = [(n, draw.randrange(1, 30)) for n in lengths]

    def cost(ends):
        return sum(c * min(e for e in ends if e >= n) for n, c in histogram)

    best = min(cost((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 2))
    assert cost(packing.best_boundaries(histogram, 3)) == best


def test_batches_hold_every_text_within_the_budget(spark):
    sizes = spark.createDataFrame([(i, i % 97) for i in range(500)] + [(1, 5000), (None, 3), (7, None)], "id long, n_tokens long")
    rows = packing.pack(sizes, buckets=4, batch_tokens=1000).collect()
    assert len(rows) == 503
    batches = Counter((r.batch_id, r.bucket_tokens) for r in rows if r.n_tokens)
    assert all(n == 1 or n * size <= 1000 for (_, size), n in batches.items())
    assert all((r.batch_id is None) == (not r.n_tokens) for r in rows)
    assert packing.pack(sizes.limit(0)).count() == 0


def test_near_duplicate_classes_equal_brute_force(spark):
    draw = random.Random(2)
    texts = {}
    for k in range(40):
        words = prose(draw, 120).split()
        for copy in range(3):
            texts[k * 3 + copy] = " ".join(words)
            words[draw.randrange(120)] = "changed"
            words[draw.randrange(120)] = "again"

    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values()):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if c == old else c for i, c in label.items()}
    found = near_duplicates.classes(spark.createDataFrame([*texts.items(), *ODD], SCHEMA)).collect()
    classes = {r.id: r.class_id for r in found}
    assert {i: classes[i] for i in texts} == label
    assert {i: classes[i] for i in range(900, 905)} == {900: 900, 901: 901, 902: 902, 903: 903, 904: 903}
    assert near_duplicates.classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_link_although_their_band_center_is_far(spark):
    draw = random.Random(5)
    words = prose(draw, 200).split()
    texts = {1: prose(draw, 200), 2: " ".join(words), 3: " ".join([*words, "more"]), 4: prose(draw, 200), 5: "so it so it so it so it so"}
    table = spark.createDataFrame([*texts.items()], "id long, text string")
    placed = spark.createDataFrame([(1, k, k) for k in (2, 3, 4, 5)], "center long, id long, group long")
    found = near_duplicates.bridges(placed, table, near_duplicates.similarities, near_duplicates.SIMILARITY)
    assert {tuple(sorted(r)) for r in found.collect()} == {(2, 3)}
    column = pa.array(texts.values())
    grid = near_duplicates.similarities(column, column)
    for i, j in itertools.product(range(5), repeat=2):
        assert grid[i, j] == near_duplicates.similarity(column[i : i + 1], column[j : j + 1])[0]


def test_few_links_join_what_all_links_join():
    draw = np.random.default_rng(11)
    for count in (0, 1, 40, 70, 400):
        a, b = draw.integers(0, 60, (2, count))

        def parts(links):
            label = list(range(60))
            for x, y in links:
                label = [label[x] if c == label[y] else c for c in label]
            return {frozenset(np.flatnonzero(np.array(label) == c)) for c in label}

        kept = near_duplicates.forest(a, b)
        assert len(kept) == 60 - len(parts(zip(a, b))) and parts(zip(a[kept], b[kept])) == parts(zip(a, b))


def test_estimates_stay_near_the_similarity():
    draw = random.Random(10)
    words = prose(draw, 2000, 10**6).split()
    texts = pa.array([" ".join(words[: 2000 - cut]) for cut in range(0, 2000, 200)] + [prose(draw, 300)])
    row, shingle, _ = near_duplicates.shingles(texts)
    sign = near_duplicates.mix(near_duplicates.signatures(row, shingle, len(texts)).view(np.uint64)).astype(np.uint8)
    sketches = pa.array([r.tobytes() for r in sign], pa.binary())
    off = near_duplicates.estimates(sketches, sketches) - near_duplicates.similarities(texts, texts)
    assert abs(off).max() < 0.13


def test_shared_passages_leave_the_later_document(spark):
    passage = "\n".join(f"a long line number {i} that two documents share" for i in range(3))
    rows = [(1, f"first of its own\n{passage}\nend"), (2, f"second\n{passage}\nend"), (3, "end\nsecond"), *ODD]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("line", F.lit(1))
    found = {r.doc_id: r for r in line_overlaps.remove_lines(table).collect()}
    assert found[1].text == rows[0][1] and found[3].text == "end\nsecond" and found[900].text is None
    assert found[2].text == "second" and found[2].lines_removed == 4
    assert line_overlaps.align([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]


def test_moved_and_repeated_passages_leave_the_later_document(spark):
    p, q = ("\n".join(f"{x} line {i} of a passage that moves about" for i in range(3)) for x in "pq")
    rows = [(1, f"one\n{p}\nmiddle\n{q}\nend"), (2, f"two\n{q}\nother\n{p}\nlast"), (3, f"three\n{p}\nagain\n{p}\nfinal")]
    found = {r.doc_id: r.text for r in line_overlaps.remove_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[0][1], 2: "two\nother\nlast", 3: "three\nagain\nfinal"}


def test_passages_of_any_earlier_document_go(spark):
    draw = random.Random(12)
    lines = ["x" * n + str(i) for i, n in enumerate((3, 9, 9, 20, 28, 35, 62))]
    # Line a first occurs in document 0 and b in 1; document 3 has both from 2.
    docs = [["a" * 40, "1"], ["b" * 40, "2"], ["a" * 40, "b" * 40, "3"], ["a" * 40, "b" * 40, "4"]]
    docs += [[draw.choice(lines) for _ in range(draw.randrange(1, 9))] for _ in range(120)]
    rows = [(i, "\n".join(d)) for i, d in enumerate(docs)]
    found = {r.doc_id: r.text for r in line_overlaps.remove_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    seen = set()
    for i, d in enumerate(docs):
        blocks = {(j, k): tuple(d[j:k]) for j in range(len(d)) for k in range(j + 1, len(d) + 1) if sum(map(len, d[j:k])) >= 60}
        gone = {x for (j, k), b in blocks.items() if b in seen for x in range(j, k)}
        assert found[i] == "\n".join(x for k, x in enumerate(d) if k not in gone), i
        seen |= set(blocks.values())


def test_common_blocks_equal_brute_force():
    draw = random.Random(8)
    for _ in range(300):
        a, b = ([{"place": k + (k > 6), "line": draw.randrange(4), "chars": 1} for k in range(draw.randrange(1, 14))] for _ in "ab")
        runs = {tuple(y["line"] for y in a[i : i + 3]) for i in range(len(a) - 2) if a[i + 2]["place"] == a[i]["place"] + 2}
        expected = {b[i + k]["place"] for i in range(len(b) - 2) for k in range(3)
                    if b[i + 2]["place"] == b[i]["place"] + 2 and tuple(y["line"] for y in b[i : i + 3]) in runs}
        assert sorted(line_overlaps.common_blocks(a, b, 3)) == sorted(expected)


def test_pipeline_judges_documents_by_id_and_text(spark):
    draw = random.Random(9)
    texts = [prose(draw, 60) for _ in range(3)]
    rows = [(1, texts[0]), (2, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[2]), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[3:]])


def test_links_of_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centers = draw.standard_normal((30, 24))
    x = np.repeat(centers, 5, axis=0) + 0.2 * draw.standard_normal((150, 24))
    x[7] = x[3]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.id: r for r in vector_duplicates.neighbours(table).collect()}
    assert [found[i].n_links for i in range(150)] == expected.tolist()
    assert all(found[200 + i].n_links == 0 and found[200 + i].kept for i in range(6))


def test_close_vectors_share_a_band_with_the_settings_of_a_large_table(spark):
    draw = np.random.default_rng(7)
    a, b = draw.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    width, bands = vector_duplicates.band_sizes(10_000_000)
    assert (width, bands) == (26, 214)
    column = pa.array([*a, *b], pa.list_(pa.float64()))
    table = spark.createDataFrame(pa.table({"id": np.arange(8000), "vector": column}))
    found = vector_duplicates.encode(table, width, bands).select("id", "bands").toArrow().sort_by("id")
    keys = found["bands"].combine_chunks().flatten().to_numpy().reshape(2, 4000, bands)
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_languages_of_held_out_texts(spark, model):
    draw = random.Random(4)
    words = {"xx": ["blor", "tag", "min"], "yy": ["ösa", "vik", "lju"]}
    rows = [(i, " ".join("".join(draw.choices(words[lang], k=3)) for _ in range(30)), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows, f"{SCHEMA}, lang string")
    learned = languages.learn(table.where("doc_id < 40"), model)
    held_out = languages.predict(table.where("doc_id >= 40").withColumn("doc_id", F.col("lang")), learned).collect()
    assert all(r.id == r.lang and 0.5 < r.score <= 1 for r in held_out)
    odd = languages.predict(spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], SCHEMA), learned).collect()
    assert {(r.lang, r.score) for r in odd} == {("und", 0.0)}


def test_a_language_of_one_much_repeated_text_is_learned(spark, model):
    french, english = "le chat dort sur la chaise bleue", "the cat sleeps on the blue chair number "
    rows = [(i, french, "fr") for i in range(3000)] + [(i, english + "abcdefgh"[i % 8] * (1 + i // 8), "en") for i in range(50)]
    learned = languages.learn(spark.createDataFrame(rows, f"{SCHEMA}, lang string"), model)
    found = languages.predict(spark.createDataFrame([(1, "la chaise dort"), (2, "the chair sleeps")], SCHEMA), learned).collect()
    assert {r.id: r.lang for r in found} == {1: "fr", 2: "en"}


def test_quality_statistics_and_verdicts(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, 100, 20)) for i in range(60)] + [(100 + i, prose(draw, 100, 20).replace(" ", "### ")) for i in range(20)]
    rows += [(200, "a b c a b c\nx\nx"), *ODD]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r for r in quality.judge(table, spark.range(50)).collect()}
    assert all(found[i].kept for i in range(60)) and not any(found[100 + i].kept for i in range(20))
    r = found[200]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (8, 8, 0, 1, 6)
    assert found[900].n_words == 0 and found[900].base_failed
    assert quality.sound(table, spark.range(50)).count() == 60


def test_weak_credentials_count_only_together(spark):
    # Made-up credentials.
    key = "aB3" + "xY7z" * 10
    rows = [(1, f"user: alice then {key} at https://host.test/login"), (2, f"only {key}"), (3, 'é token = "0123abcd"'), *ODD]
    table = spark.createDataFrame(rows, SCHEMA)
    found = secrets.scan(table)
    kinds = {r.id: [secrets.KINDS[s.rank] for s in r.spans] for r in found.collect()}
    assert kinds[1] == ["account", "key", "endpoint"] and kinds[2] == [] and kinds[3] == ["assign"]
    texts = {r.doc_id: r.text for r in secrets.redact(table, found).collect()}
    assert texts[3] == 'é [secret]"' and texts[2] == rows[1][1] and texts[900] is None


def test_keys_count_after_an_equals_sign_and_beside_an_endpoint(spark):
    # Made-up credentials.
    key = "aB3" + "xY7z" * 9 + "q"
    rows = [(1, f"AWS_ACCESS_KEY_ID=AKIA{'Z9' * 8}\nAWS_SECRET_ACCESS_KEY={key}"), (2, f"{key} for https://host.test/v1"), (3, f"KEY={key}")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = secrets.scan(table)
    assert {r.id: [secrets.KINDS[s.rank] for s in r.spans] for r in found.collect()} == {1: ["access", "key"], 2: ["key", "endpoint"], 3: []}
    texts = {r.doc_id: r.text for r in secrets.redact(table, found).collect()}
    assert texts[1] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]" and texts[2] == "[secret] for [secret]"


def test_very_many_secrets_in_one_text(spark):
    # Made-up credentials.
    texts = ["é " + "".join(f"token={i:08d}{'é' * (i % 3)} and {'f' * (i % 5)} " for i in range(n)) for n in (255, 256, 257, 40_000)]
    table = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = secrets.scan(table)
    spans = {r.id: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    cleaned = {r.doc_id: r.text for r in secrets.redact(table, found).collect()}
    for i, text in enumerate(texts):
        assert spans[i] == [m.span() for m in re.finditer(r"token=\d+", text)]
        assert cleaned[i] == re.sub(r"token=\d+", "[secret]", text)


def test_pipeline_returns_texts_with_their_batches(spark):
    rows = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "more"), (2, None)], SCHEMA).withColumn("n_tokens", F.lit("clash"))
    found = corpus_pipeline.plan_batches(spark, rows, "").collect()
    assert Counter(r.text for r in found) == {"some words": 2, "more": 1, None: 1}
    assert all((r.batch_id is None) == (r.text is None) for r in found) and found[0].asDict().keys() == {
        "doc_id", "text", "n_tokens", "bucket_tokens", "batch_id"}


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/x.py", "code"), ("a/b/c/y.py", None), ("z.py", "a licence of no kind"), ("a/w.py", "# Licensed under CC BY-NC 4.0."), (None, "x")]
    found = {r.path: (r.licence, r.inherited_from) for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/x.py"] == ("MIT", "a") and found["a/b/c/y.py"] == ("Apache-2.0", "a/b")
    assert found["a/w.py"] == ("CC-BY-NC-4.0", None) and found["z.py"] == (None, None) and len(found) == 6


def test_licences_by_full_texts_headers_and_spdx_lines(spark):
    full = {name: text for name, text in licences.templates() if len(text) > 600}
    gpl = """# tool.py - does things
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os"""
    rows = [(f"{x}/LICENSE", f"Copyright (c) 2020 Some Name\n\n{text}") for x, text in full.items()]
    rows += [("s/a.c", "/* SPDX-License-Identifier: MIT */\nint x;"), ("s/b.py", gpl), ("s/c.md", "MIT License"), ("s/d.md", "GNU General Public License"),
             ("s/e.c", "/*\n * " + full["BSD-2-Clause"].replace("\n", "\n * ") + "*/\nint y;"), ("s/f.md", "Apache License"),
             ("MIT/own/LICENSE", "All rights reserved. No license is granted."), ("MIT/own/x.py", "code"), ("MIT/y.py", "code")]
    found = {r.path: r.licence for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {x: found[f"{x}/LICENSE"] for x in full} == {x: x for x in full}
    assert [found[f"s/{x}"] for x in ("a.c", "b.py", "c.md", "d.md", "e.c", "f.md")] == [
        "MIT", "GPL-2.0", "MIT", "GPL-1.0-or-later", "BSD-2-Clause", "Apache-2.0"]
    assert found["MIT/own/x.py"] is None and found["MIT/own/LICENSE"] is None and found["MIT/y.py"] == "MIT"


def test_licences_inside_longer_files_and_odd_rows(spark):
    full = {name: text for name, text in licences.templates() if len(text) > 600}
    prose = "They walked along the river until the light was gone. " * 40
    rows = [("readme.md", f"# Tool\n\n{prose}\n\n## License\n\nMIT License\n"), ("x.html", f"<!-- {full['ISC']} -->\n<p>{prose}</p>"),
            ("long.txt", prose * 200 + "\nReleased under the MIT License.\n" + prose * 200), ("p.txt", f"He asked permission. {prose}"),
            ("m.txt", "He studied at MIT and lost his driving license"), ("o.c", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;"),
            ("t.c", "// SPDX-License-Identifier:\nint x;"), ("e.txt", ""), ("n.txt", None), ("n.txt", None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "path string, text string, licence int, term string")
    found = {r.path: r.licence for r in licences.licences(table).collect()}
    assert found == {"readme.md": "MIT", "x.html": "ISC", "long.txt": "MIT", "p.txt": None, "m.txt": None, "o.c": "MIT OR Apache-2.0",
                     "t.c": None, "e.txt": None, "n.txt": None}
    assert licences.licences(table.limit(0)).count() == 0


def test_word_hashes_of_much_text_take_little_memory():
    texts = pa.array(["some words of a text " * 1000] * 400)
    tracemalloc.start()
    row, word = word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    alone = word_hashes(texts[:1])[1]
    assert (row == np.repeat(np.arange(400), 5000)).all() and (word == np.tile(alone, 400)).all()
    assert peak < 20 * texts.nbytes
