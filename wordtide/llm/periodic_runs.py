"""Find stretches of text that repeat with a period of any number of words.

A run is a stretch of words at least twice as long as its smallest period
(the distance at which all its words are identical) that cannot be extended.

Squares, two equal halves side by side, are caught as words are appended: each
completed block of 2^k words watches for its return 4 to 8 block lengths on.
Every square with a half of that length holds three blocks in a row that
return at the same distance, so blocks that do are followed to both sides,
word by word, until the words differ.  All squares caught at one
distance then merge into one run.  Halves of fewer than 16 words are caught by
single words.  For a text of n words this takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordtide.llm.arrays import MIX, mix, slices, split_words

TEXT_BYTES = 4 << 20
SMALL = 16
KEPT = 8  # hashes of blocks of 1, 8, 64, ... words are kept for following a repeat to its ends


def stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def returning_blocks(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and distance of stretches of three or more blocks that all return at that distance."""
    names = np.concatenate([names, np.zeros(8 * size, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(names, 4 * size)[4 * size : -4 * size : size]
    caught = later == names[: len(later) * size : size, None]
    block, distance = np.nonzero(caught[:-2] & caught[1:-1] & caught[2:])
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    first = np.ones(len(block) + 1, bool)
    first[1:-1] = (np.diff(distance) != 0) | (np.diff(block) != 1)
    first = np.flatnonzero(first)
    return block[first[:-1]] * size, (block[first[1:] - 1] + 3) * size, distance[first[:-1]] + 4 * size


def extended(start: np.ndarray, end: np.ndarray, distance: np.ndarray, kept: list[tuple[int, np.ndarray]]) -> None:
    """Move starts and ends outwards while the words at that distance stay equal."""
    for size, names in reversed(kept):
        for _ in range(KEPT - 1):
            left = np.maximum(start - size, 0)
            start -= size * ((start >= size) & (names[left] == names[left + distance]))
            right = np.minimum(end, len(names) - 1 - distance)
            end += size * ((right == end) & (names[right] == names[right + distance]))


def find_runs(words: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``least`` words.

    ``words`` has a number for each word, and no run is longer than ``longest``.
    """
    found = []
    for period in range(1, min(SMALL, longest // 2 + 1)):
        start, end = stretches(words[period:] == words[:-period], max(period, least - period))
        found.append((start, end + period, np.full(len(start), period)))
    names, size, kept = mix(words.astype(np.uint64) * MIX + np.uint64(1)), 1, []
    while 8 * size <= longest:
        if size >= SMALL // 4:
            start, end, distance = returning_blocks(names, size)
            if len(start):
                extended(start, end, distance, kept)
                long = end - start >= np.maximum(distance, least - distance)
                found.append((start[long], (end + distance)[long], distance[long]))
        if not kept or size == KEPT * kept[-1][0]:
            kept.append((size, names))
        names, size = mix(names[:-size] * MIX + names[size:]), 2 * size
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, end, period = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[smallest], end[smallest], period[smallest]


def mark_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row.

    ``runs`` lists each run of at least ``least`` words with its start (a word
    number from 0), length and smallest period, by start and period.
    ``collapsed`` has the text's words, joined by single spaces, without what
    repeats: of each run only the first period stays.  Null texts and texts
    without words give no runs and the empty text.  Repeated rows give repeated
    results, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")
    kind = dict(rows.dtypes)["doc_id"]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=TEXT_BYTES):
            words = split_words(batch["text"])
            gaps = np.arange(len(batch))  # one word of its own after each text keeps runs apart
            firsts = words.starts[:-1] + gaps
            line = np.insert(words.codes.astype(np.int64), words.starts[1:], len(words.vocabulary) + gaps)
            start, end, period = find_runs(line, int(words.counts.max()), least)
            row = np.searchsorted(firsts, start, side="right") - 1
            order = np.lexsort((period, start))
            start, end, period, row = start[order], end[order], period[order], row[order]
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - firsts[row], end - start, period)], names=["start", "length", "period"])
            repeats = np.zeros(len(line) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, end, -1)
            kept = np.delete(np.cumsum(repeats)[:-1] == 0, words.starts[1:] + gaps)
            texts = pa.ListArray.from_arrays(offsets(kept, words.starts), words.vocabulary.take(pa.array(words.codes[kept])))
            ends = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            columns = [batch["doc_id"], pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(ends, runs), pc.binary_join(texts, " ")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(marked, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def offsets(kept: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Where each text's kept words start."""
    return pa.array(np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32))
