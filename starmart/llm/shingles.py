"""Hashed word shingles of whole texts, computed on Arrow batches.

Words are runs of bytes other than space and the ASCII controls 9 to 13, with
A-Z lowered.  A text's shingles are its runs of ``width`` consecutive words; a
text with fewer words has its whole sequence as its one shingle, and a text
without words has none.  Everything is vectorised over blocks of a few
megabytes, so memory does not depend on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x100000001B3)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def row_blocks(bounds: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``block_bytes`` each; a longer row has a block of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the number of words of each row."""
    rows = len(bounds) - 1
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    reach = np.diff(np.append(at, len(data)))
    powers = np.full(int(reach.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    body = slice(int(at[0]), len(data))
    place = np.arange(at[0], len(data)) - np.repeat(at, reach)
    terms = np.where(inside[body], _LOWER[data[body]] * powers[place], np.uint64(0))
    hashes = mix(np.add.reduceat(terms, at - at[0]))
    return hashes, np.diff(np.searchsorted(at, bounds))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingle hashes of each row end to end, their number per row)."""
    data, bounds = text_bytes(texts)
    for first, last in row_blocks(bounds):
        low, high = int(bounds[first]), int(bounds[last])
        words, n_words = _word_hashes(data[low:high], bounds[first : last + 1] - low)
        ends = np.cumsum(n_words)
        joined = words.copy()
        for k in range(1, min(width, len(words))):
            joined[: len(words) - k] = mix(joined[: len(words) - k] * _STEP + words[k:])
        sets = []
        for end, n in zip(ends.tolist(), n_words.tolist(), strict=True):
            if n >= width:
                sets.append(np.unique(joined[end - n : end - width + 1]))
            elif n:
                whole = words[end - n : end - n + 1]
                for k in range(1, n):
                    whole = mix(whole * _STEP + words[end - n + k : end - n + k + 1])
                sets.append(mix(whole + np.uint64(n)))
            else:
                sets.append(words[:0])
        yield first, np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))
