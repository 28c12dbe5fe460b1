"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of characters other than space, tab, LF, VT, FF and CR, with A-Z lower-cased.
Texts are handled in groups of about half a megabyte, so memory follows the longest text rather than
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose output bits all depend on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = (_powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _tables
    if n <= 2 * GROUP_BYTES:
        if len(_tables[0]) < n:
            _tables = (_powers(_BASE, 2 * GROUP_BYTES), _powers(_BASE_INVERSE, 2 * GROUP_BYTES))
        return _tables
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their UTF-8 bytes, byte offsets); null is empty."""
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        data = np.zeros(0, np.uint8)
    else:
        data = np.frombuffer(texts.buffers()[2], np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses from one text into the next.

    ``breaks`` marks the byte values that separate words."""
    word = ~breaks[data]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[heads], last[tails] = word[heads], word[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text's words begin among them (one more entry at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = word_spans(lower, offsets)
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * power[: len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)
