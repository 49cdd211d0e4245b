"""Near-duplicate texts by weighted minwise hashing of their word shingles.

A text is the multiset of its five-word shingles.  Its signature follows
BagMinHash: every unit of a shingle's count carries a Poisson process over
time, and each of the signature's places keeps the earliest point that falls
to it.  Counts are split into doubling ranges; a range is one process whose
points are thinned to the units below the count, so that work grows with the
logarithm of the count.  Two signatures agree in a place with a probability of
exactly the texts' weighted Jaccard similarity.  Texts that agree in a band of
places are candidates.  The share of equal places estimates their similarity;
only where it may reach the threshold are the texts fetched and their shingles
compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.words import GOLD, mix, slices, word_hashes
from reelscope.session import store

WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold misses all bands with a probability of (1 - 0.8**6)**40 = 0.000005.
BANDS, ROWS = 40, 6
PLACES = BANDS * ROWS
# A pair at the threshold has an estimate below this with a probability under 0.000001 (five standard errors).
LEAST_ESTIMATE = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / PLACES) ** 0.5
# Texts and bytes of a block that is compared with another block at once, about.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 2 << 20
# Shingles that one matrix product covers.
COLUMNS = 4096
# Odd factors that make a hash depend on the order of its parts.
FACTORS = np.arange(1, 2 * max(WORDS, ROWS), 2, dtype=np.uint64) * GOLD


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash) of every shingle, and two fingerprints of each text's whole word sequence.

    A text with fewer words than a shingle is one shingle.
    """
    row, word = word_hashes(texts)
    n = len(row)
    total = np.zeros(n, np.uint64)
    full = np.zeros(n, bool)
    for k in range(min(WORDS, n)):
        same = row[k:] == row[: n - k]
        total[: n - k] += np.where(same, word[k:] * FACTORS[k], np.uint64(0))
        full = np.concatenate([same, np.zeros(k, bool)])
    if n < WORDS:
        full = np.zeros(n, bool)
    first = np.ones(n, bool)
    first[1:] = row[1:] != row[:-1]
    prints = np.zeros((2, len(texts)), np.uint64)
    if n:
        place = np.arange(n, dtype=np.uint64) - np.repeat(np.flatnonzero(first), np.diff(np.append(np.flatnonzero(first), n))).astype(np.uint64)
        starts = np.flatnonzero(first)
        for k in range(2):
            prints[k, row[starts]] = np.add.reduceat(mix(word + (place + np.uint64(k << 40)) * GOLD), starts)
    chosen = full | first
    return row[chosen], mix(total[chosen]), prints


def counted(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count) of the distinct shingles of each row."""
    key = mix(shingle + row.astype(np.uint64) * GOLD)
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return row[order][starts], shingle[order][starts], np.diff(np.append(starts, len(key)))


def signatures(row: np.ndarray, shingle: np.ndarray, rows: int, places: int = PLACES) -> np.ndarray:
    """Signature of every row, (rows, places) times; infinite for rows without shingles.

    All points up to a time are drawn at which every place has most likely got
    one; the few rows with a place left are drawn again up to twice the time.
    """
    row, shingle, count = counted(row, shingle)
    weight = np.bincount(row, count, rows)
    found = np.full(rows * places, np.inf)
    until = places * (np.log(places) + 4) / np.maximum(weight, 1)
    while len(row):
        low, high = 0, 1  # units of the count from low up to high
        r, s, c = row, shingle, count
        while len(r):
            _points(r, s, c, low, high, until, places, found)
            low, high = high, 2 * high
            more = c > low
            r, s, c = r[more], s[more], c[more]
        left = np.isinf(found.reshape(rows, places)).any(axis=1)
        again = left[row]
        row, shingle, count = row[again], shingle[again], count[again]
        until *= 2
    return found.reshape(rows, places)


def _points(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, low: int, high: int, until: np.ndarray,
            places: int, found: np.ndarray) -> None:
    """Puts the earliest points of the processes over the units low..high into ``found``."""
    state = mix(shingle ^ np.uint64(high))
    time, end = np.zeros(len(row)), until[row]
    while len(row):
        state = mix(state + GOLD)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (high - low)
        on = time <= end
        row, count, time, end, state = row[on], count[on], time[on], end[on], state[on]
        pick = mix(state ^ GOLD)
        unit = low + ((pick >> np.uint64(32)) % np.uint64(high - low)).astype(np.int64)
        place = ((pick & np.uint64(0xFFFFFFFF)) % np.uint64(places)).astype(np.int64)
        hit = unit < count
        np.minimum.at(found, (row * places + place)[hit], time[hit])


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every unit of the shingles' counts; equal units of two texts are what they have in common."""
    row, shingle, count = counted(*shingles(texts)[:2])
    unit = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(row, count), mix(np.repeat(shingle, count) + unit.astype(np.uint64) * GOLD)


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in equal rows."""
    keys = [(row, mix(unit + row.astype(np.uint64) * GOLD)) for row, unit in map(units, (left, right))]
    shared = np.isin(keys[0][1], keys[1][1])
    both = np.bincount(keys[0][0][shared], minlength=len(left))
    either = sum(np.bincount(r, minlength=len(left)) for r, _ in keys) - both
    return both / np.maximum(either, 1)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of every left text with every right text, by matrix products."""
    sides = [(len(texts), *units(texts)) for texts in (left, right)]
    common = np.intersect1d(sides[0][2], sides[1][2])
    both = np.zeros((len(left), len(right)))
    for start in range(0, len(common), COLUMNS):
        part = common[start : start + COLUMNS]
        held = []
        for n, row, unit in sides:
            at = np.minimum(np.searchsorted(part, unit), len(part) - 1)
            hit = part[at] == unit
            m = np.zeros((n, len(part)), np.float32)
            m[row[hit], at[hit]] = 1
            held.append(m)
        both += held[0] @ held[1].T
    sizes = [np.bincount(row, minlength=n) for n, row, _ in sides]
    return both / np.maximum(sizes[0][:, None] + sizes[1] - both, 1)


def fingerprints(texts: DataFrame) -> DataFrame:
    """(id, k1, k2, bands, sketch) of (id, text) rows with a word.

    Fingerprints of the word sequence, band hashes, and the signature with a byte for each place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, part in slices(b.column(1), 2 << 20):
                row, shingle, prints = shingles(part)
                some = np.unique(row)
                if not len(some):
                    continue
                sign = mix(signatures(np.searchsorted(some, row), shingle, len(some)).view(np.uint64))
                bands = (sign.reshape(len(some), BANDS, ROWS) * FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * GOLD).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
                ids = b.column(0).slice(start, len(part)).take(pa.array(some))
                k1, k2 = (pa.array(p[some].view(np.int64)) for p in prints)
                sketch = pa.array([r.tobytes() for r in sign.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, k1, k2, lists, sketch], names=["id", "k1", "k2", "bands", "sketch"])

    return texts.mapInArrow(run, "id long, k1 long, k2 long, bands array<long>, sketch binary")


def places_of(sketches: pa.Array) -> np.ndarray:
    """The bytes of a column of sketches, a row each."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, PLACES)


def estimate(equal: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal bytes; different places have equal ones once in 256 times."""
    return (equal - 1 / 256) / (1 - 1 / 256)


def estimates(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Estimated similarity of every left sketch with every right one."""
    a, b = places_of(left), places_of(right)
    return estimate(sum((a[:, k, None] == b[:, k]).astype(np.uint8) for k in range(PLACES)) / PLACES)


def possible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The (a, b) rows whose estimated similarity may reach the threshold, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = places_of(batch.column(2)) == places_of(batch.column(3))
            yield batch.select([0, 1]).filter(pa.array(estimate(equal.mean(axis=1)) >= LEAST_ESTIMATE))

    left, right = (sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "sketch_a", "sketch_b")
    return joined.mapInArrow(run, "a long, b long").distinct()


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the exact similarity to (a, b) rows; ``texts`` holds one (id, text) row per id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(2), 2 << 20):
                for inner, other in slices(batch.column(3).slice(start, len(part)), 2 << 20):
                    at = start + inner
                    value = pa.array(similarity(batch.column(2).slice(at, len(other)), other))
                    ends = [batch.column(k).slice(at, len(other)) for k in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*ends, value], names=["a", "b", "similarity"])

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, "a long, b long, similarity double")


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate class of every document: (id, class_id, kept), one row per distinct id.

    Documents whose shingles have a weighted Jaccard similarity of 0.8 or more
    are linked; a class is a connected group, named by its smallest id, which
    is the document to keep.  Texts that differ only in white space and the
    case of A-Z are copies.  Null, empty and blank texts are in classes of
    their own.  Rows with a null id are left out; of rows that repeat an id the
    smallest text counts.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("id is not null")
    prints = store(fingerprints(rows), "fingerprints")
    copies = prints.groupBy("k1", "k2").agg(F.min("id").alias("first"))
    firsts = prints.select("id", "k1", "k2", "bands").join(copies, ["k1", "k2"]).where("id = first").dropDuplicates(["id"])
    places = store(firsts.select("id", F.explode("bands").alias("band")), "bands")
    shared = store(places.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-bands")
    pairs = places.join(shared, "band").where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b"))
    pairs = store(pairs.distinct(), "pairs")
    involved = store(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "involved")
    sketches = store(prints.select("id", "sketch").join(involved, "id", "left_semi"), "sketches")

    def texts_of(some: DataFrame) -> DataFrame:
        return store(rows.join(store(some.distinct(), "ids"), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")), "texts")

    # First every text against the smallest id of its bands, then what that leaves open.
    near = store(possible(pairs, sketches), "near")
    texts = texts_of(near.select(F.col("a").alias("id")).union(near.select("b")))
    linked = store(compare(near, texts).where(F.col("similarity") >= SIMILARITY).select("a", "b"), "linked")
    placed = pairs.select(F.col("a").alias("center"), F.col("b").alias("id")).join(connected_components(linked), "id", "left")
    placed = store(placed.select("center", "id", F.coalesce("component", "id").alias("group")), "placed")
    ends = bridges(placed, sketches, estimates, LEAST_ESTIMATE, every_end=True)
    ends = store(ends.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ends")
    links = linked.union(bridges(placed.join(ends, "id", "left_semi"), texts_of(ends), similarities, SIMILARITY))
    exact = prints.join(copies, ["k1", "k2"]).where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(exact))
    found = rows.select("id").distinct().join(groups, "id", "left")
    return found.select("id", F.coalesce("component", "id").alias("class_id"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def forest(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links a-b that join all that the links join, fewer of them than there are ends."""
    root, kept, left = np.arange(max(a.max(), b.max()) + 1 if len(a) else 0), [], np.arange(len(a))
    while len(left := left[root[a[left]] != root[b[left]]]):
        for at in left[np.unique(root[a[left]], return_index=True)[1]]:  # one link out of every part
            if root[a[at]] != root[b[at]]:
                root[root == root[b[at]]] = root[a[at]]
                kept.append(int(at))
    return kept


def first_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of one link a-b for every end."""
    return np.union1d(*(np.unique(x, return_index=True)[1] for x in (a, b)))


def bridges(placed: DataFrame, values: DataFrame, score: Callable[[pa.Array, pa.Array], np.ndarray], least: float,
            every_end: bool = False) -> DataFrame:
    """Links (a, b) between different groups, among the texts that share a band; a score from ``least`` on links.

    ``placed`` holds (center, id, group): the texts around each band center,
    among which are all candidates.  ``values`` holds what ``score`` compares,
    (id, value).  Those outside a center's largest group meet all others, block
    by block: rows grow with the number of blocks, not of pairs.  The links told
    join the same groups as all links would; with ``every_end``, they name every
    text that has a link instead.
    """
    values = values.toDF("id", "value")
    placed = store(placed.join(values.select("id", F.octet_length("value").alias("bytes")), "id"), "placed")
    sizes = placed.groupBy("center", "group").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    hubs = sizes.groupBy("center").agg(
        F.max(F.struct("n", "bytes", "group")).alias("largest"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.count("*").alias("groups"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES, F.lit(1))).cast("int")

    hubs = hubs.where("groups > 1").select(
        "center", F.col("largest.group").alias("largest"), blocks(F.col("n"), F.col("bytes")).alias("all"),
        blocks(F.col("n") - F.col("largest.n"), F.col("bytes") - F.col("largest.bytes")).alias("outside"))
    placed = placed.join(store(hubs, "hubs"), "center")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asking = placed.where("group <> largest").select("center", "id", "group", own("outside").alias("x"), every("all").alias("y"), F.lit(True).alias("asks"))
    asked = placed.select("center", "id", "group", every("outside").alias("x"), own("all").alias("y"), F.lit(False).alias("asks"))

    def run(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids, group = block["id"].to_numpy(), np.unique(block["group"].to_numpy(), return_inverse=True)[1]
        sides = [np.flatnonzero(asks), np.flatnonzero(~asks)]
        value = score(*(block["value"].take(pa.array(side)).combine_chunks() for side in sides))
        i, j = np.nonzero((value >= least) & (group[sides[0]][:, None] != group[sides[1]]))
        i, j = sides[0][i], sides[1][j]
        one = first_links(i, j) if every_end else forest(group[i], group[j])
        return pa.table({"a": ids[i[one]], "b": ids[j[one]]})

    return asking.union(asked).join(values, "id").groupBy("center", "x", "y").applyInArrow(run, "a long, b long")
