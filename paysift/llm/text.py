"""Words of whole Arrow text columns as numpy arrays, with 64-bit hashes.

A column's bytes are handled at once rather than word by word: one pass marks where words
start and end, and a running polynomial sum gives every word's hash. Python work per word is
nil, so a task handles tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone and whole.
SLICE_BYTES = 4 << 20
#: The same where each byte of text takes dozens more at once.
HELD_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

#: True for the bytes that separate words: the space and \\t \\n \\v \\f \\r.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Words(NamedTuple):
    """Words of some texts in order: row of the text, byte offsets in ``data``, hash."""

    n_texts: int
    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of each text; null texts have none. ``lower`` lower-cases A-Z only."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.null_count:
        texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        none = np.zeros(0, np.int64)
        return Words(len(texts), np.zeros(0, np.uint8), none, none, none, np.zeros(0, np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    bounds = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[:-1][(bounds[:-1] < size)]
    first[cuts] = inside[cuts]
    cuts = bounds[1:][bounds[1:] > 0] - 1
    last[cuts] = inside[cuts]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    running = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, size), out=running[1:])
    hashes = mix((running[end] - running[start]) * _power(_BASE_INVERSE, size)[start])
    return Words(len(texts), data, np.searchsorted(bounds, start, "right") - 1, start, end, hashes)


def slices(batches: Iterator[pa.RecordBatch], *columns: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text in ``columns`` (text), or of one row."""
    for batch in batches:
        ends = np.zeros(batch.num_rows + 1, np.int64)
        for column in columns or ("text",):
            texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
            ends += np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word's index, hash) of each run of ``size`` consecutive words inside one text."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += found.hash[k : k + n] * _PLACE[k]
    at = np.flatnonzero(found.text[:n] == found.text[size - 1 :])
    return at, mix(total[at])
