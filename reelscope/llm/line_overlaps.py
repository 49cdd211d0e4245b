"""Removes passages that a document shares with an earlier one, by aligning the two documents' lines.

Lines that occur in more than one document lead to documents that overlap: the
shortest blocks of such lines that are long enough to be a passage point from
every document to the first that holds them.  These pairs hold every passage
that any earlier document has.  Each pair is aligned with patience diff; aligned
blocks of enough text are deleted from the later document.  Where lines are left, a suffix automaton finds the
blocks that moved or repeat, which one alignment cannot hold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import store

# Characters that an aligned block needs to be a passage rather than a common phrase.
LEAST_CHARS = 60
SPACES = " \t\r"


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in both sequences, in order, by patience diff.

    Equal lines at both ends of a stretch match; between them, lines that are
    unique in both stretches and keep their order divide it further.
    """
    found, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, i_end, j, j_end = open_.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        often_a, often_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {x: k for k, x in enumerate(b[j:j_end], j) if often_b[x] == 1}
        anchors = longest_rising([(k, place[x]) for k, x in enumerate(a[i:i_end], i) if often_a[x] == 1 and x in place])
        for x, y in anchors:
            open_.append((i, x, j, y))
            found.append((x, y))
            i, j = x + 1, y + 1
        if anchors:
            open_.append((i, i_end, j, j_end))
    return sorted(found)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in order, whose second numbers rise (patience sorting)."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        if pile:
            before[k] = last[pile - 1]
        tops[pile : pile + 1], last[pile : pile + 1] = [y], [k]
    k, found = last[-1] if last else -1, []
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def suffix_automaton(sequence: list) -> tuple[list[dict], list[int], list[int]]:
    """(next state by item, longest run, state of the next shorter runs) of all states; every run of the sequence is a path from 0."""
    steps, size, link, last = [{}], [0], [-1], 0
    for x in sequence:
        new = len(steps)
        steps.append({})
        size.append(size[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and x not in steps[p]:
            steps[p][x] = new
            p = link[p]
        if p < 0:
            continue
        q = steps[p][x]
        if size[q] > size[p] + 1:
            copy = len(steps)
            steps.append(dict(steps[q]))
            size.append(size[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and steps[p].get(x) == q:
                steps[p][x] = copy
                p = link[p]
            q = copy
        link[new] = q
    return steps, size, link


def all_blocks(earlier: list[dict], later: list[dict], least_chars: int) -> list[int]:
    """Places of the later document's lines in any block of ``least_chars`` characters or more that the earlier one holds."""
    sequence: list = []
    for k, x in enumerate(earlier):
        if k and x["place"] != earlier[k - 1]["place"] + 1:
            sequence.append((k,))  # equals no line
        sequence.append(x["line"])
    steps, size, link = suffix_automaton(sequence)
    upto = [0]
    for x in later:
        upto.append(upto[-1] + x["chars"])
    first = [len(later)] * len(later)
    state = n = 0
    for k, x in enumerate(later):
        if k and x["place"] != later[k - 1]["place"] + 1:
            state = n = 0
        while state and x["line"] not in steps[state]:
            state = link[state]
            n = size[state]
        if x["line"] in steps[state]:
            state, n = steps[state][x["line"]], n + 1
        # The longest block that ends here holds all others that do.
        if n and upto[k + 1] - upto[k + 1 - n] >= least_chars:
            first[k] = k + 1 - n
    found, start = [], len(later)
    for k in range(len(later) - 1, -1, -1):
        start = min(start, first[k])
        if start <= k:
            found.append(later[k]["place"])
    return found[::-1]


def common_blocks(earlier: list[dict], later: list[dict], least_chars: int) -> list[int]:
    """Places of the later document's lines that lie in common blocks of at least ``least_chars`` characters."""
    found = aligned_blocks(earlier, later, least_chars)
    return found if len(found) == len(later) else all_blocks(earlier, later, least_chars)


def aligned_blocks(earlier: list[dict], later: list[dict], least_chars: int) -> list[int]:
    """Places of the later document's lines that lie in aligned blocks of at least ``least_chars`` characters."""
    matches = align([x["line"] for x in earlier], [x["line"] for x in later])
    found: list[int] = []
    block: list[int] = []
    for k, (i, j) in enumerate(matches):
        block.append(j)
        ends = k + 1 == len(matches)
        if not ends:
            x, y = matches[k + 1]
            ends = earlier[x]["place"] != earlier[i]["place"] + 1 or later[y]["place"] != later[j]["place"] + 1
        if ends:
            if sum(later[m]["chars"] for m in block) >= least_chars:
                found += [later[m]["place"] for m in block]
            block = []
    return found


def short_blocks(lines: list[dict], least_chars: int) -> set[int]:
    """Hashes of the shortest blocks of ``least_chars`` characters that begin or end at each line.

    Every line of a longer block lies in one of them that is within the block.
    """
    found = set()
    for order in (1, -1):
        rows = lines[::order]
        for i in range(len(rows)):
            k, chars = i, 0
            while chars < least_chars and k < len(rows) and rows[k]["place"] == rows[i]["place"] + order * (k - i):
                chars += rows[k]["chars"]
                k += 1
            if chars >= least_chars:
                found.add(hash(tuple(x["line"] for x in rows[i:k][::order])))
    return found


def line_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, place, number, line, chars) of every line with text.

    place counts these lines only, number counts all lines of the text from 0;
    line is a hash.
    """
    lines = F.transform(F.split(F.col(f"`{text_col}`").cast("string"), "\n"), lambda x, i: F.struct(
        i.alias("number"), F.btrim(x, F.lit(SPACES)).alias("text")))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.posexplode(F.filter(lines, lambda x: x["text"] != "")).alias("place", "at"))
    return rows.where("id is not null").select(
        "id", "place", "at.number", F.xxhash64("at.text").alias("line"), F.length("at.text").alias("chars"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_chars: int = LEAST_CHARS) -> DataFrame:
    """(id, number, line) of the lines to delete: blocks that an earlier document holds too.

    Documents are ordered by id.  Lines are equal if they are so without white
    space at their ends.  Repetition inside one document is left alone.
    """
    lines = store(line_rows(docs, id_col, text_col), "lines")
    shared = lines.groupBy("line").agg((F.min("id") != F.max("id")).alias("shared")).where("shared").drop("shared")
    repeated = store(lines.join(store(shared, "shared-lines"), "line"), "repeated-lines")
    sequences = repeated.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "line", "chars"))).alias("lines"))
    sequences = store(sequences, "sequences")
    id_type = lines.schema["id"].dataType.simpleString()

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(len(b)):
                found = pa.array(short_blocks(b.column(1)[k].as_py(), least_chars), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(b.column(0)[k], len(found)), found], names=["id", "passage"])

    held = store(sequences.select("id", "lines").mapInArrow(passages, f"id {id_type}, passage long"), "passages")
    owners = held.groupBy("passage").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner <> last").drop("last")
    pairs = held.join(store(owners, "owners"), "passage").where("id <> owner").select("id", "owner").distinct()
    both = pairs.join(sequences.withColumnsRenamed({"id": "owner", "lines": "earlier"}), "owner").join(sequences, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, places = [], []
            for k in range(len(b)):
                found = common_blocks(b.column(1)[k].as_py(), b.column(2)[k].as_py(), least_chars)
                ids += [b.column(0)[k]] * len(found)
                places += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, b.column(0).type), pa.array(places, pa.int32())], names=["id", "place"])

    aligned = both.select("id", "earlier", "lines").mapInArrow(run, f"id {id_type}, place int")
    return aligned.distinct().join(repeated.select("id", "place", "number", "line"), ["id", "place"]).drop("place")


def remove_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without the passages that earlier ones hold; adds ``lines_removed`` (long).

    A copy of an earlier document keeps an empty text.  Null texts and rows
    with a null id stay as they are; rows that repeat an id lose the lines found
    for it where they hold them at the same place.  Other columns stay.
    """
    gone = repeated_lines(docs, id_col, text_col, least_chars)
    gone = gone.groupBy("id").agg(F.collect_set(F.xxhash64("number", "line")).alias("_gone")).withColumnRenamed("id", "_id")
    rows = docs.select(F.struct("*").alias("_row"), F.col(f"`{id_col}`").alias("_id"), F.split(F.col(f"`{text_col}`").cast("string"), "\n").alias("_lines"))
    rows = rows.join(gone, "_id", "left")
    kept = F.filter("_lines", lambda x, i: ~F.array_contains("_gone", F.xxhash64(i, F.xxhash64(F.btrim(x, F.lit(SPACES))))))
    rows = rows.withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    text = F.when(F.col("_kept").isNull(), F.col("_row")[text_col]).otherwise(F.array_join("_kept", "\n"))
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept")).cast("long")
    return rows.select(*(text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns), removed.alias("lines_removed"))
