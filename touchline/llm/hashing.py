"""64-bit hashes of words and word windows over Arrow text columns, by numpy.

Texts are handled as UTF-8 bytes.  A word is a run of word bytes; A-Z count as
a-z.  Two different words or windows share a hash with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_random.integers(1, 2**62)) * 4 + 1
_POWERS: list[np.ndarray] = []


def word_bytes(separators: bytes) -> np.ndarray:
    """Table of byte values for hashing: zero for separators, A-Z as a-z."""
    table = _BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words end at ASCII white space only.
SPACED = word_bytes(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES)
        _POWERS[:] = [
            np.multiply.accumulate(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _POWERS[0], _POWERS[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a run of texts: hashes, byte starts, and the first word of each text."""

    rows: range
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray  # len(rows) + 1


def hashed_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text; a missing text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    every = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        data = every[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        values = table[data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if len(starts):
            up, down = _powers(len(data))
            hashes = _mix(np.add.reduceat(values * up[: len(data)], starts) * down[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(range(row, end), data, hashes, starts, np.searchsorted(starts, bounds))
        row = end


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ``length - 1`` words begin none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for place in range(length):
        total += hashes[place : place + n] * _PLACE[place % len(_PLACE)]
    return _mix(total)


def shingle_sets(texts: pa.Array, length: int, table: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """The sorted distinct word windows of every text, in order of the texts.

    A text of fewer words than ``length`` has one window, all of it; a text
    without words has none.
    """
    for words in hashed_words(texts, table):
        hashes = windows(words.hashes, length)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= length:
                yield np.unique(hashes[a : b - length + 1])
            else:
                yield windows(words.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def word_starts(words: Words, table: np.ndarray, lengths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in bytes: the places of the words that have it, and hashes of their beginnings."""
    if not len(words.starts):
        return
    up, down = _powers(len(words.data))
    values = table[words.data]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    sizes = np.add.reduceat((values != 0).astype(np.int64), words.starts)
    for length in lengths:
        places = np.flatnonzero(sizes >= length)
        starts = words.starts[places]
        yield places, _mix((sums[starts + length] - sums[starts]) * down[starts] + np.uint64(length))
