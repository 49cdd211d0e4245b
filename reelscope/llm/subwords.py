"""SentencePiece encoding and decoding of whole texts through a table of distinct chunks.

A chunk is a run of whitespace markers with the characters up to the next
marker.  When no piece of the model holds a marker after another character,
no piece can cross from one chunk into the next, so each distinct chunk needs
to be segmented only once; a text's ids are its chunks' ids joined by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.words import slices

MARK = "▁"
# Texts in which a marker follows another marker or starts the text, and their further markers.
ODD = f"^[ {MARK}]|[ {MARK}]{{2}}|{MARK}"
FURTHER = re.compile("(?<= ) +")


def load_model(path: str | None = None) -> bytes:
    """The model file's bytes, which jobs ship to the executors.

    ``path`` defaults to the 32k BPE model in the folder that the environment
    variable TOKENIZER_DIR names.  A model whose pieces could cross chunks, or
    that changes the text before it segments it, is refused.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in p.lstrip(MARK) for p in map(sp.id_to_piece, range(sp.get_piece_size()))):
        raise ValueError("a piece of this model crosses whitespace markers; its chunks are not independent")
    if sp.normalize(" AÄ  ﬁ ") != f"{MARK * 2}AÄ{MARK * 2}ﬁ{MARK}":
        raise ValueError("this model normalises its input; only models that keep the text as it is are supported")
    return model


class Segmenter:
    """Segments the distinct chunks of a text column."""

    def __init__(self, model: bytes) -> None:
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
        """(first chunk of each text and the end, table row of every chunk, ids by table row).

        Chunks go without their first marker, which the library puts itself.
        Empty texts must come as null.
        """
        odd = pc.match_substring_regex(texts, ODD).to_pylist()
        if any(odd):
            texts = pa.array([plain_spaces(t) if o else t for t, o in zip(texts.to_pylist(), odd)], texts.type)
        split = pc.fill_null(pc.split_pattern(texts, " "), [])
        table = split.flatten().dictionary_encode()
        chunks = table.dictionary.to_pylist()
        ids = self.sp.encode(chunks, num_threads=1)
        if "" in chunks:  # a marker alone, at the end of a text
            ids[chunks.index("")] = [self.sp.piece_to_id(MARK)]
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return ends.astype(np.int64), table.indices.to_numpy(), ids


def plain_spaces(text: str) -> str:
    """The text with one space between chunks; further markers, which the library treats alike, stay in the chunk."""
    return FURTHER.sub(lambda m: MARK * len(m[0]), " " + text.replace(MARK, " "))[1:]


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids array<int>), one row per input row.

    Equal to the library's ``encode`` of the whole text without begin and end
    ids.  A null or empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model)
        for b in batches:
            for start, texts in slices(b.column(1)):
                ends, rows, ids = segment(texts)
                size = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, size.sum())
                # Each chunk's ids move from their place in the table to their place in the text.
                upto = np.concatenate([[0], np.cumsum(size[rows])])
                shift = (np.cumsum(size) - size)[rows] - upto[:-1]
                values = flat[np.repeat(shift, size[rows]) + np.arange(upto[-1])]
                lists = pa.ListArray.from_arrays(pa.array(upto[ends].astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(texts)), lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.nullif(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded``, the library's decoding of ``ids``, to (id, ids) rows; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        for b in batches:
            for start in range(0, len(b), 500):
                part = b.slice(start, 500)
                ids = part.column(1)
                flat = ids.flatten().to_numpy().tolist()
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]).tolist()
                texts = [sp.decode(flat[i:j]) if j > i else "" for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "ids", "decoded"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, ids array<int>, decoded string")


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every text: (id, n_tokens long), one row per input row; 0 for a null or empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model)
        for b in batches:
            for start, texts in slices(b.column(1)):
                ends, rows, ids = segment(texts)
                upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))[rows])])
                counts = pa.array(np.diff(upto[ends]), pa.int64())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(texts)), counts], names=["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.nullif(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_tokens long")
