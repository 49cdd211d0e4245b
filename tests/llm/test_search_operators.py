"""Search operators against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import exact_search, hard_negatives, ranked_search

ODD = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
VECTORS = "vec_id long, embedding array<double>, label int, vector string"


def vector_rows(seed, count, size=6, scale=1.0):
    draw = np.random.default_rng(seed)
    x = draw.standard_normal((count, size)) * scale * draw.choice([0.2, 1, 3], (count, 1))
    x[5] = x[9]  # a tie
    x[7] = 0
    return [(i, v.tolist(), int(draw.integers(3)), "clash") for i, v in enumerate(x)]


def integers(rows):
    return {i: np.array([math.floor(256 * c) for c in v], object) for i, v, *_ in rows}


def test_highest_products_equal_brute_force(spark):
    rows = vector_rows(1, 300)
    table = spark.createDataFrame(rows + [(1000 + i, v, 0, "") for i, v in enumerate(ODD)] + [rows[0], (None, rows[0][1], 0, "")], VECTORS)
    found = exact_search.nearest(table, F.col("vec_id") % 5 == 0).collect()
    x, expected = integers(rows), set()
    for q in range(0, 300, 5):
        best = sorted((-x[q].dot(x[i]), i) for i in x if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_highest_products_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("reelscope.llm.vector_blocks.ROWS", 32)
    monkeypatch.setattr("reelscope.llm.vector_blocks.BROADCAST_BYTES", 0)
    test_highest_products_equal_brute_force(spark)


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0], 1, ""), (50, [2.0], 1, ""), (3, [], 2, "")]
    found = exact_search.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == {(0, 1, 50, 131072), (0, 2, 3, 0), (50, 1, 0, 131072), (50, 2, 3, 0)}
    none = spark.createDataFrame([], VECTORS)
    assert exact_search.nearest(none, F.lit(True)).count() == 0
    assert hard_negatives.mine(none, F.lit(True), F.col("label")).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 10**6, 2**28])
def test_products_from_residues_are_exact(largest):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (2, 20, 130))
    assert (hard_negatives.products(a, b, 130.0 * largest**2) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rows = vector_rows(2, 250)
    table = spark.createDataFrame(rows + [(1000 + i, v, 0, "") for i, v in enumerate(ODD)] + [(2000, rows[0][1], None, ""), rows[3]], VECTORS)
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0, F.col("label")).collect()
    x, label, expected = integers(rows), {r[0]: r[2] for r in rows}, set()
    for a in range(0, 250, 5):
        order = sorted((-x[a].dot(x[i]), i) for i in x if i != a)
        for p, positive in [(-s, i) for s, i in order if label[i] == label[a]][:5]:
            fit = [(-s, i) for s, i in order if label[i] != label[a] and 50 * p <= -100 * s <= 95 * p][:3]
            expected |= {(a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(fit)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def ranked_by_hand(docs, queries, k=10):
    words = {i: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in docs}
    words = {i: w for i, w in words.items() if w}
    total, count, times = sum(map(len, words.values())), len(words), {i: Counter(w) for i, w in words.items()}
    held = Counter(t for c in times.values() for t in c)
    for item, text in queries:
        scores = Counter()
        for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1)))
            for i, c in times.items():
                if c[t]:
                    m = 25 + 75 * len(words[i]) * count // total
                    scores[i] += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(best))


@pytest.mark.parametrize("shard_bytes,block", [(8 << 20, 128), (3000, 4)])
def test_ranked_documents_equal_a_full_scan(spark, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Äh", "naïve", "ÉT", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return "".join(w + draw.choice([" ", ", ", "_", "\n"]) for w in draw.choices(words, weights, k=n))

    docs = [(i, text(draw.choice([3, 20, 60]))) for i in range(600)] + [(700, None), (701, " .,"), (702, "w1 " * 40_000), (703, "")]
    docs += [(704 + i, docs[0][1].upper()) for i in range(30)]
    queries = [(i, text(draw.choice([1, 4, 12]))) for i in range(40)] + [(90, None), (91, "!"), (92, "nowhere"), (93, docs[0][1])]
    index = ranked_search.build(spark.createDataFrame(docs, "doc_id long, text string").withColumn("term", F.lit(1)))
    found = ranked_search.search(index, spark.createDataFrame(queries, "item string, text string"), "item").collect()
    expected = {(str(q), *rest) for q, *rest in ranked_by_hand(docs, queries)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_an_empty_index_finds_nothing(spark):
    index = ranked_search.build(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert ranked_search.search(index, spark.createDataFrame([(1, "word")], "item int, text string"), "item").count() == 0
