"""Word hashes of Arrow text columns, computed for whole batches at once with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return; A-Z and a-z count as the same letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1D
HASHED_BYTES = 1 << 20


def slices(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``most_bytes`` at most, each with its first row's number.

    A longer text is a part of its own; memory follows the part, not the batch.
    """
    ends = text_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(buffer, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every output bit depends on every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * GOLD)
BYTE[ord("A") : ord("Z") + 1] = BYTE[ord("a") : ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def word_hashes(texts: pa.Array, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(row number, 64-bit hash) of every word, in order; null texts have none.

    ``space`` tells for each of the 256 bytes whether it parts words.  Hashing
    takes some 50 bytes of memory for each byte of text, so it goes part by part.
    """
    ends = text_offsets(texts)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = [(start, *_part_hashes(part, space)) for start, part in slices(texts, HASHED_BYTES)]
    return np.concatenate([row + start for start, row, _ in found]), np.concatenate([word for *_, word in found])


def _part_hashes(texts: pa.Array, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = text_offsets(texts)
    first, last = int(ends[0]), int(ends[-1])
    if last == first:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    inside = ~space[data]
    # A word starts after a space or where a text starts, and ends likewise.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = ends[1:-1] - first
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:-1] = inside[:-1] & ~inside[1:]
    closes[-1] = inside[-1]
    closes[cuts] |= inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(closes)
    powers, inverse = _powers_upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return np.searchsorted(ends - first, starts, side="right") - 1, hashes
