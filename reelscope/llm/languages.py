"""Language identification by unigram piece models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, by the
forward algorithm; a text's is the product over its words.  The probabilities
are learned by expectation maximisation over labelled words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.subwords import MARK
from reelscope.llm.words import mix, slices

UNKNOWN = "und"
# Labelled texts that each language is learned from, about.
SAMPLE_TEXTS = 300
ROUNDS = 4
# Letters of a word that are segmented together; longer words are scored in stretches.
LONGEST = 40
BASE = np.uint64(0x9E3779B97F4A7C15)
NOT_LETTERS = r"[^\p{L}]+"


@dataclass
class Pieces:
    """Hashes of the vocabulary's pieces in ascending order; the number after the last stands for unknown letters."""

    keys: np.ndarray
    longest: int

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = {sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))}
        names = {n.lower() for n in names}
        hashes = []
        for name in names:
            h = 0
            for c in name:
                h = (h * int(BASE) + ord(c) + 1) & (1 << 64) - 1
            hashes.append(h)
        return cls(np.unique(mix(np.array(hashes, np.uint64))), max(map(len, names)))

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Letters per word and, for every end position, the pieces that may end there as (words, starts, pieces)."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max(initial=0))
        text = np.zeros((width, len(words)), np.uint64)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), size)
        text[np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size), owner] = flat + np.uint64(1)
        ends: list[list[tuple]] = [[] for _ in range(width + 1)]
        for start in range(width):
            rows = np.flatnonzero(size > start)
            h = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                on = size[rows] >= end
                rows, h = rows[on], h[on] * BASE + text[end - 1, rows[on]]
                key = mix(h)
                piece = np.searchsorted(self.keys, key)
                known = self.keys[np.minimum(piece, len(self.keys) - 1)] == key
                if end == start + 1:
                    piece, known = np.where(known, piece, len(self.keys)), np.ones(len(rows), bool)
                if known.any():
                    ends[end].append((rows[known], start, piece[known]))
        joined = []
        for found in ends[1:]:
            joined.append((np.concatenate([r for r, _, _ in found]), np.concatenate([np.full(len(r), s) for r, s, _ in found]), np.concatenate([p for _, _, p in found])))
        return size, owner, joined


def forward(size: np.ndarray, ends: list[tuple], probability: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to every position, (positions, words), for one language."""
    upto = np.zeros((len(ends) + 1, len(size)))
    upto[0] = 1
    for end, (rows, starts, pieces) in enumerate(ends, 1):
        upto[end] = np.bincount(rows, upto[starts, rows] * probability[pieces], len(size))
    return upto


def fit(pieces: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts."""
    size, _, ends = pieces.lattice(words)
    n = len(pieces.keys) + 1
    probability = np.full(n, 1 / n)
    for _ in range(ROUNDS):
        upto = forward(size, ends, probability)
        total = upto[size, np.arange(len(size))]
        after = np.zeros_like(upto)
        after[size, np.arange(len(size))] = 1
        expected = np.zeros(n)
        for end in range(len(ends), 0, -1):
            rows, starts, found = ends[end - 1]
            flow = probability[found] * after[end, rows]
            np.add.at(after, (starts, rows), flow)
            expected += np.bincount(found, flow * upto[starts, rows] * counts[rows] / total[rows], n)
        probability = (expected + 0.01) / (expected.sum() + 0.01 * n)
    probability[-1] = probability.min()
    return probability


@dataclass
class Model:
    pieces: Pieces
    languages: list[str]
    probabilities: np.ndarray


def stretches(word: str) -> list[str]:
    marked = MARK + word
    return [marked[i : i + LONGEST] for i in range(0, len(marked), LONGEST)]


def learn(examples: DataFrame, vocabulary: bytes, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learns every language of the labelled examples; rows with a null text or label are left out.

    ``vocabulary`` is a SentencePiece model file's content.  About SAMPLE_TEXTS
    different texts a language are used, chosen by a hash of the text, and all
    of a language with fewer; copies count once.
    """
    rows = examples.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang")).dropna()
    texts = F.approx_count_distinct(F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg((F.lit(float(SAMPLE_TEXTS)) / texts).alias("share"))
    chosen = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40))
    chosen = chosen.select("lang", "text").distinct()
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word")).where("word <> ''")
    table = words.groupBy("lang", "word").count().toPandas()
    pieces = Pieces.load(vocabulary)
    languages, fitted = [], []
    for lang, part in sorted(table.groupby("lang"), key=lambda x: x[0]):
        split = [(s, n) for w, n in zip(part["word"], part["count"]) for s in stretches(w)]
        languages.append(lang)
        fitted.append(fit(pieces, [s for s, _ in split], np.array([n for _, n in split], float)))
    return Model(pieces, languages, np.array(fitted).reshape(len(languages), -1))


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """Log probability of every word in every language, (words, languages)."""
    scores = np.zeros((len(words), len(model.languages)))
    for first in range(0, len(words), 20_000):
        parts = [stretches(w) for w in words[first : first + 20_000]]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        split = [s for p in parts for s in p]
        order = np.argsort([len(s) for s in split], kind="stable")
        for some in np.array_split(order, 8):  # words of like lengths, so that little room is padding
            if len(some):
                size, _, ends = model.pieces.lattice([split[i] for i in some])
                for k, probability in enumerate(model.probabilities):
                    total = forward(size, ends, probability)[size, np.arange(len(size))]
                    np.add.at(scores[:, k], first + owner[some], np.log(np.maximum(total, 1e-300)))
    return scores


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score) of every text, one row per input row.

    ``score`` is the language's share of the probability that all languages
    give the text.  A text that is null or has no letter is "und" with score 0,
    as is every text if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, texts in slices(b.column(1)):
                lists = pc.split_pattern_regex(pc.utf8_lower(texts), NOT_LETTERS)
                table = lists.flatten().dictionary_encode()
                words = table.dictionary.to_pylist()
                scores = word_scores(model, words) if model.languages else np.zeros((len(words), 1))
                real = np.array([w != "" for w in words], bool)
                scores[~real] = 0
                rows = table.indices.to_numpy()
                owner = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                letters = np.bincount(owner, real[rows], len(texts)) > 0
                total = np.stack([np.bincount(owner, s[rows], len(texts)) for s in scores.T], axis=1)
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                known = letters & bool(model.languages)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(start, len(texts)), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))], names=["id", "lang", "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, lang string, score double")
