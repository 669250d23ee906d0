"""Vectorised text helpers for Arrow batches inside Spark tasks.

A word is a run of characters other than space, TAB, LF, VT, FF and CR.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 16 << 20


@dataclass
class Words:
    """The words of a column: ``codes[starts[i]:starts[i + 1]]`` index ``vocabulary`` for row i."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``most`` bytes of ``column`` or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
        at = 0
        while at < len(batch):
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, with A-Z lower-cased when ``lower`` is set."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # text edges of white space leave empty pieces
        full = codes != empty
        starts = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])[starts]
        codes = codes[full]
    return Words(starts, codes, encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, equal in every process: a polynomial in random byte values."""
    if not len(strings):
        return np.empty(0, np.uint64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    offsets = offsets - first
    base, inverse = np.uint64(0xD6E8FEB86659FD93), np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    table = mix(np.arange(1, 257, dtype=np.uint64) * MIX)
    powers = np.cumprod(np.full(len(raw) + 1, base), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[raw] * powers[:-1], dtype=np.uint64)])
    shifts = np.cumprod(np.full(len(raw) + 1, inverse), dtype=np.uint64)
    starts, ends = offsets[:-1], offsets[1:]
    return mix((sums[ends] - sums[starts]) * shifts[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words that start at each position; the last n - 1 cross the end and are for callers to drop."""
    out = hashes.copy()
    for k in range(1, min(n, len(hashes))):
        out[: len(out) - k] = out[: len(out) - k] * MIX + hashes[k:]
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` of all i, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
