"""Word positions and fingerprints of whole texts, computed with numpy inside tasks.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Fingerprints are 64-bit polynomial hashes; those of
word windows come from the hashes of their words, so the white space between words
does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes hashed at a time; bounds the temporary arrays, whatever the length of a text.
_SLICE = 1 << 18
_Result = TypeVar("_Result")


def released(result: _Result | None = None) -> _Result | None:
    """The same result, after memory that is not used any more went back to the system; waiting workers would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def _power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=2)
def _kept_powers(base: int) -> np.ndarray:
    return _power_table(base, _SLICE)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base. Only those for one slice are kept: longer tables would stay in every waiting worker."""
    return _kept_powers(base)[:count] if count <= _SLICE else _power_table(base, count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any part of them can serve as a key."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair, independent of where the range lies."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(codes) + 1)[start] + (end - start).astype(np.uint64))


def hash_rows(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of a matrix of codes."""
    return mix((codes * _powers(_BASE, codes.shape[1])).sum(axis=1, dtype=np.uint64))


@dataclass
class Words:
    """Words of many texts in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies within one text."""
        at = np.arange(len(self.hash))
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = at[at + size <= last]
        return at, self.hash_windows(at, size)

    def hash_windows(self, at: np.ndarray, size: int) -> np.ndarray:
        if not len(at):
            return np.zeros(0, dtype=np.uint64)
        return _range_hashes(self.hash, at, at + size)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_utf8()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_utf8())
    texts = texts.cast(pa.large_utf8()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offset = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offset[0]: offset[-1]], offset - offset[0]


def in_slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``most_bytes`` together, or one row where a text is longer."""
    for batch in batches:
        released()
        end = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = end[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(end, before + most_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    released()


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """Words and word hashes of the texts; ``lower`` maps A-Z to a-z first, ``separator`` marks the bytes between words."""
    data, offset = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    edge = inside[1:] != inside[:-1]
    start, end = np.flatnonzero(edge[:-1] & inside[1:-1]), np.flatnonzero(edge & inside[:-1])
    border = np.unique(offset[1:-1])
    border = border[(border > 0) & (border < len(data))]
    border = border[inside[border] & inside[border + 1]]
    if len(border):
        start, end = np.sort(np.append(start, border)), np.sort(np.append(end, border))
    hashes = np.empty(len(start), dtype=np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + _SLICE, side="right")))
        base = start[low]
        hashes[low:high] = _range_hashes(_BYTE_CODE[data[base: end[high - 1]]], start[low:high] - base, end[low:high] - base)
        low = high
    return Words(data, offset, start, end, np.searchsorted(start, offset), hashes)
