"""Ranked word search over an inverted index, by Block-Max MaxScore.

``build`` turns documents into shards: a shard lists, for every term, the
documents that hold it, in compressed blocks with bounds of their entries.
``search`` ranks documents for many queries at once.  In every shard, a query's
strongest lists are read whole until the lists that are left cannot lift a new
document among the k best.  From those, blocks are read only where a found
document may still make it by the block's own bound.  The shards' best
documents are merged at the end.

A term is a run of letters, digits and characters beyond ASCII, its letters A-Z
taken as a-z.  A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) for N
documents, df of them with the term.  A document scores, for every term of the
query, repeats included, weight * (10**9 * tf // (1000 * tf + 8 * m)); m is
25 + 75 * n * N // L for a document of n terms, of L in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.words import slices, word_hashes
from reelscope.session import store

# Bytes of text in a shard, about, and entries of a block.
SHARD_BYTES, BLOCK = 8 << 20, 128
# Queries that one task takes to a shard.
QUERIES = 512
# Bytes that part terms: ASCII characters other than letters and digits.
PARTING = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX = ("shard long, term long, first int, last int, entries int, most int, shortest int, data binary, "
         "ids array<long>, words long")


def packed(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in 7-bit groups, a byte each, the last one below 128; and where each number ends."""
    size = 1 + sum((numbers >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    data = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        some = size > k
        data[(ends - size)[some] + k] = (numbers[some] >> 7 * k & 127) + 128 * (size[some] > k + 1)
    return data, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers of ``packed`` data."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.append(0, ends[:-1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def blocks(row: np.ndarray, term: np.ndarray, size: int) -> dict[str, np.ndarray | pa.Array]:
    """Index blocks of up to ``size`` entries from the row number and hash of every word of a shard, rows ascending."""
    length = np.bincount(row)
    order = np.argsort(term, kind="stable")
    row, term = row[order], term[order]
    new = np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))
    starts = np.flatnonzero(new)
    row, term, times = row[starts], term[starts], np.diff(np.append(starts, len(row)))
    place = np.arange(len(term))
    place -= np.repeat(*_runs(term))
    begins = np.flatnonzero(place % size == 0)
    gap = np.diff(row, prepend=0)
    gap[begins] = 0
    data, ends = packed(np.stack([gap, times, length[row]], axis=1).ravel())
    stops = np.append(begins[1:], len(term))
    offsets = np.append(0, ends[3 * stops - 1]).astype(np.int32)
    return {
        "term": term[begins].view(np.int64), "first": row[begins], "last": row[stops - 1], "entries": stops - begins,
        "most": np.maximum.reduceat(times, begins), "shortest": np.minimum.reduceat(length[row], begins),
        "data": pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
    }


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of every run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return starts, np.diff(np.append(starts, len(keys)))


def build(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored index of a table: a row per block of a term's entries, and one per shard with its documents (no term).

    Rows with a null id and texts without a term, null ones included, are left
    out.  Rows that repeat an id are documents of their own.
    """
    schema = pa.schema([("shard", pa.int64()), ("term", pa.int64()), *((n, pa.int32()) for n in ("first", "last", "entries", "most", "shortest")),
                        ("data", pa.binary()), ("ids", pa.list_(pa.int64())), ("words", pa.int64())])

    def batch(shard: int, columns: dict) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        columns["shard"] = np.full(count, shard)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for b in batches:
            for start, texts in slices(b.column(1), SHARD_BYTES):
                ids = b.column(0).slice(start, len(texts)).to_numpy()
                order = np.argsort(ids, kind="stable")
                row, term = word_hashes(texts.take(pa.array(order)), PARTING)
                if not len(row):
                    continue
                held, row = np.unique(row, return_inverse=True)
                yield batch(shard, {"ids": [ids[order[held]]], "words": [len(row)]})
                found = blocks(row, term, BLOCK)
                for at in range(0, len(found["term"]), 50_000):
                    yield batch(shard, {name: column[at : at + 50_000] for name, column in found.items()})
                shard += 1

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return store(rows.where("id is not null and text is not null").mapInArrow(run, INDEX), "index")


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query_id, term, times) of the queries' distinct terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in slices(b.column(1)):
                row, term = word_hashes(texts, PARTING)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start).take(pa.array(row)), pa.array(term.view(np.int64))], names=["query_id", "term"])

    rows = queries.select(F.col(f"`{id_col}`").alias("query_id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("query_id is not null")
    kind = rows.schema["query_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"query_id {kind}, term long").groupBy("query_id", "term").agg(F.count("*").alias("times"))


class TermList:
    """A term's entries in one shard: its blocks' bounds, and their documents and scores when asked for."""

    def __init__(self, rows: dict[str, np.ndarray], weight: int, documents: int, words: int):
        self.first, self.last, self.entries, self.data = rows["first"], rows["last"], rows["entries"], rows["data"]
        self.weight, self.documents, self.words = weight, documents, words
        self.bounds = self.score(rows["most"].astype(np.int64), rows["shortest"].astype(np.int64))
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def score(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        m = 25 + 75 * length * self.documents // self.words
        return self.weight * (10**9 * times // (1000 * times + 8 * m))

    def entries_of(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the entries of some blocks, documents ascending; a block is decompressed once."""
        new = np.array([k for k in some if k not in self.read], np.int64)
        if len(new):
            gap, times, length = unpacked(np.frombuffer(b"".join(self.data[k] for k in new), np.uint8)).reshape(-1, 3).T
            ends = np.cumsum(self.entries[new])
            total = np.cumsum(gap)
            base = self.first[new] - total[ends - self.entries[new]]
            found = np.split(total + np.repeat(base, self.entries[new]), ends[:-1]), np.split(self.score(times, length), ends[:-1])
            self.read.update(zip(new.tolist(), zip(*found)))
        return tuple(np.concatenate(c) for c in zip(*(self.read[k] for k in some.tolist())))


def best(lists: list[tuple[TermList, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of a query's k best documents of a shard, given its terms' lists and their repeats in the query."""
    lists = sorted(((x, n) for x, n in lists if x.bound), key=lambda pair: -pair[0].bound * pair[1])
    # What each list and all weaker ones can add to a document.
    rest = np.cumsum([x.bound * n for x, n in lists][::-1])[::-1].tolist() + [0]
    docs, scores, bar = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for at, (x, n) in enumerate(lists):
        if rest[at] >= bar:  # essential: a document may make it by this list and weaker ones alone
            found, added = x.entries_of(np.arange(len(x.entries)))
            docs, where = np.unique(np.concatenate([docs, found]), return_inverse=True)
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, where, np.concatenate([scores, added * n]))
            scores = total
        else:
            block = np.minimum(np.searchsorted(x.last, docs), len(x.last) - 1)
            inside = x.first[block] <= docs
            inside &= docs <= x.last[block]
            on = scores + np.where(inside, x.bounds[block] * n, 0) + rest[at + 1] >= bar
            docs, scores, block, inside = docs[on], scores[on], block[on], inside[on]
            if inside.any():
                found, added = x.entries_of(np.unique(block[inside]))
                place = np.minimum(np.searchsorted(found, docs), len(found) - 1)
                scores = scores + np.where(found[place] == docs, added[place] * n, 0)
        if len(scores) >= k:
            bar = max(bar, int(np.partition(scores, -k)[-k]))
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def search(index: DataFrame, queries: DataFrame, id_col: str, text_col: str = "text", k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best documents of an index for every query row with a term.

    Only documents with a score above 0 count; fewer are returned where there
    are fewer.  Equal scores go by smaller doc_id.  Rows that repeat a query's id
    are one query of all their terms.
    """
    totals = index.where("term is null").agg(F.sum(F.size("ids")).alias("documents"), F.sum("words").alias("words")).first()
    documents, words = totals.documents or 0, totals.words or 0
    terms = store(query_terms(queries, id_col, text_col), "query-terms")
    query_type = terms.schema["query_id"].dataType.simpleString()
    groups = -(-terms.select("query_id").distinct().count() // QUERIES)
    lists = index.where("term is not null").join(terms.select("term").distinct(), "term")
    lists = store(lists.select("shard", "term", "first", "last", "entries", "most", "shortest", "data"), "lists")
    held = lists.groupBy("term").agg(F.sum("entries").alias("held"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("held") + 1))).alias("weight")
    part = F.pmod(F.xxhash64("query_id"), F.lit(max(groups, 1))).alias("part")
    asked = terms.groupBy(part, "term").agg(F.collect_list(F.struct("query_id", "times")).alias("asked")).join(held.select("term", weight), "term")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("term", "ascending"), ("first", "ascending")])
        columns = {n: table[n].to_numpy() for n in ("first", "last", "entries", "most", "shortest", "data")}
        found: dict = {}
        for start, size in zip(*_runs(table["term"].to_numpy())):
            rows = {n: c[start : start + size] for n, c in columns.items()}
            x = TermList(rows, table["weight"][start].as_py(), documents, words)
            for query in table["asked"][start].as_py():
                found.setdefault(query["query_id"], []).append((x, query["times"]))
        ranked = [(query, *best(its, k)) for query, its in found.items()]
        counts = [len(docs) for _, docs, _ in ranked]
        return pa.table({
            "query_id": pa.array([query for query, *_ in ranked], table.schema.field("asked").type.value_type.field("query_id").type).take(
                pa.array(np.repeat(np.arange(len(ranked)), counts))),
            "shard": np.repeat(table["shard"][0].as_py(), sum(counts)),
            "place": np.concatenate([docs for _, docs, _ in ranked]), "score": np.concatenate([scores for *_, scores in ranked]),
        })

    heaps = lists.join(asked, "term").groupBy("shard", "part").applyInArrow(run, f"query_id {query_type}, shard long, place long, score long")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id", "shard", "place")
    named = heaps.join(index.where("term is null").select("shard", "ids"), "shard").select(
        "query_id", F.get("ids", F.col("place").cast("int")).alias("doc_id"), "score", "shard", "place")
    return named.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
