"""Find passages of 50 words or more that occur more than once, even with a few words changed.

1. Compact windows: under a hash function, every shingle of five words that is
   the smallest of some 50 words stands for the longest stretch around it in
   which it is smallest.  A Cartesian tree over the hashes gives these
   stretches, about one for 25 words.  All passages in a stretch that reach
   over its shingle share its hash, so one row stands for all of them.
2. Windows with the same hash meet.  Documents whose windows agree under enough
   hash functions at one place, or that share a block of 43 words as it is,
   are candidates.  Each is paired with the first document that has the hash,
   so a group of copies gives one pair a copy.
3. The two texts of a candidate pair are aligned, a byte a word: shared
   shingles at nearly the same distance may be parted by changed, added or
   missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import MIX, Words, hash_strings, mix, ngram_hashes, ragged, slices, split_words
from wordtide.llm.stored import stored

LEAST, SHINGLE = 50, 5
SHINGLES = LEAST - SHINGLE + 1
HASHES, ENOUGH = 4, 2
KINDS = 8  # the lowest bits of a key tell its hash function; HASHES stands for blocks
GRID = 8
BLOCK = LEAST - GRID + 1
MOST_FILTER_BITS = 30  # 128 MB
HOT, SALTS = 1000, 64
SLICE_BYTES = 4 << 20  # of text; its hashes take many times as much
DRIFT = 8  # words that may be added or missing between two parts of a passage


def least_places(order: np.ndarray) -> np.ndarray:
    """For every start, the first place of the smallest of the next SHINGLES hashes."""
    place, span = np.arange(len(order)), 1
    while span < SHINGLES:
        step = min(span, SHINGLES - span)
        left = order[:-step] <= order[step:]
        order, place = np.where(left, order[:-step], order[step:]), np.where(left, place[:-step], place[step:])
        span += step
    return place


def stretches(place: np.ndarray, order: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest stretch around each place in which its hash is the smallest.

    ``place`` has all shingles that are smallest somewhere, ``order`` their
    hashes, ``first`` and ``last`` the bounds of their texts.  Such a stretch ends at
    another of these places, so a Cartesian tree over them is enough.  The
    stack holds its right edge.
    """
    left, right, edge, text = first.copy(), last.copy(), [], -1
    places, hashes = place.tolist(), order.tolist()
    for i, start in enumerate(first.tolist()):
        if start != text:
            edge, text = [], start
        while edge and hashes[edge[-1]] > hashes[i]:
            right[edge.pop()] = places[i] - 1
        if edge:
            left[i] = places[edge[-1]] + 1
        edge.append(i)
    return left, right


def keys_of(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (hashes & ~np.uint64(KINDS - 1) | np.uint64(kind)).view(np.int64)


class Filter:
    """A bitmap of keys; it is as large as they need, up to a bound, and lets others pass now and then."""

    def __init__(self, keys: DataFrame):
        self.bits = min(max(int(16 * keys.count()).bit_length(), 16), MOST_FILTER_BITS)
        slot = F.shiftright("key", 3).bitwiseAND((1 << self.bits) - 1)
        marked = keys.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(63).cast("int").alias("bit"))
        found = marked.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        self.map = np.zeros(1 << (self.bits - 6), np.int64)
        self.map[found["at"].to_numpy()] = found["bits"].to_numpy()

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> 3) & ((1 << self.bits) - 1)
        return (self.map[slot >> 6] >> (slot & 63)) & 1 > 0


def compact_windows(words: Words, known: Filter | None = None) -> tuple[np.ndarray, ...]:
    """Key, start and end of the windows of all texts; with ``known``, only those with a key in it, and blocks around them."""
    if not (words.counts >= LEAST).any():
        return (np.empty(0, np.int64),) * 3
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles, found = ngram_hashes(hashes, SHINGLE), []
    starts = ragged(words.starts[:-1], np.maximum(words.counts - LEAST + 1, 0))
    for kind in range(HASHES):
        order = mix(shingles + MIX * np.uint64(kind + 1))
        smallest = least_places(order)[starts]
        place = np.unique(smallest)
        row = np.searchsorted(words.starts, place, side="right") - 1
        left, right = stretches(place, order[place], words.starts[row], words.starts[row + 1] - SHINGLE)
        key = keys_of(order[place], kind)
        if known is not None:
            wanted = known.has(key)
            key, left, right = key[wanted], left[wanted], right[wanted]
            if kind == 0:  # any text with these 50 words has a block at the same distance from their smallest shingle
                own = known.has(keys_of(order[smallest], 0))
                block = np.unique(smallest[own] - (smallest - starts)[own] // GRID * GRID)
                found.append((keys_of(ngram_hashes(hashes, BLOCK)[block], HASHES), block, block + BLOCK))
        found.append((key, left, right + SHINGLE))
    return tuple(np.concatenate(side) for side in zip(*found))


def shingle_codes(letters: np.ndarray) -> np.ndarray:
    """The five bytes from each position as one number."""
    letters = letters.astype(np.int64)
    return sum((letters[k : len(letters) - SHINGLE + 1 + k] << 8 * k for k in range(SHINGLE)), np.int64(0))


def meet(length: int, start: np.ndarray, end: np.ndarray, kind: np.ndarray) -> bool:
    """Whether windows of ENOUGH hash functions cover one word, or there is a block."""
    if (kind == HASHES).any():
        return True
    covered = np.zeros((HASHES, length + 1), np.int32)
    np.add.at(covered, (kind, start), 1)
    np.add.at(covered, (kind, end), -1)
    return bool(((np.cumsum(covered, axis=1) > 0).sum(axis=0) >= ENOUGH).any())


def common_passages(text: np.ndarray, other: np.ndarray, itself: bool, percent: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and start in ``other`` of the passages of ``text`` that ``other`` has, in letters of a byte a word.

    A passage is a run of windows of the least length whose shingles are
    ``percent`` similar.  ``itself``: both are one text, whose passages are looked for further ahead.
    """
    ours, theirs = shingle_codes(text), shingle_codes(other)
    known, first = np.unique(theirs, return_index=True)
    at = np.minimum(np.searchsorted(known, ours), len(known) - 1)
    shift = np.arange(len(ours)) - first[at]
    shifts, counts = np.unique(shift[(known[at] == ours) & ((shift > 0) | (not itself))], return_counts=True)
    shifts = shifts[counts >= SHINGLE]
    least = -(-2 * SHINGLES * percent // (100 + percent))
    for group in np.split(shifts, np.flatnonzero(np.diff(shifts) > DRIFT) + 1):
        source = np.full(len(ours), -1)
        for step in group.tolist():
            low, high = max(step, 0), min(len(ours), len(theirs) + step)
            same = np.flatnonzero(ours[low:high] == theirs[low - step : high - step]) + low
            source[same] = np.where(source[same] < 0, same - step, source[same])
        hits = np.concatenate([[0], np.cumsum(source >= 0)])
        good = np.flatnonzero(hits[SHINGLES:] - hits[:-SHINGLES] >= least)
        for run in np.split(good, np.flatnonzero(np.diff(good) > SHINGLES) + 1) if len(good) else []:
            whole = np.flatnonzero(source[run[0] : run[-1] + SHINGLES] >= 0) + run[0]  # the edges are equal words
            start, end = int(whole[0]), int(whole[-1]) + SHINGLE
            if end - start >= LEAST:
                yield start, end, int(source[start])


def look_up(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` joined by key with ``known``, which has each key once and its ``count`` of rows.

    Keys with over a thousandth of all rows are dealt to many tasks.
    """
    total = known.agg(F.sum("count")).first()[0] or 0
    hot = F.broadcast(known.where(F.col("count") * HOT > total).select("key", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    rows = rows.join(hot, "key", "left").withColumn("salt", salt).drop("hot")
    return rows.join(known.join(hot, "key", "left").withColumn("salt", F.explode(salts)).drop("hot"), ["key", "salt"]).drop("salt")


def find(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per passage: doc_id, start, end (words, exclusive), other_id and other_start.

    Each passage is paired with the same one in the lowest doc_id that has it,
    or further ahead in the document itself.  A group of many copies gives one row
    per copy, not per pair; a document with several copies has a row for each.
    Letter case of A-Z is ignored; words may be changed, added and left out as
    far as five-word shingles stay ``percent`` similar.  A document is compared
    only with the first one that has a window's hash, so a changed passage that
    is like those of later documents alone can be missed.  Rows without doc_id or
    with under 50 words have no passages; repeated rows of one doc_id count
    once; other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text").where("doc_id is not null")
    kind = dict(rows.dtypes)["doc_id"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(compact_windows(split_words(batch["text"], lower=True))[0])], names=["key"])

    repeated = stored(rows.select("text").mapInArrow(keyed, "key long").groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    sent = docs.sparkSession.sparkContext.broadcast(Filter(repeated))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            words = split_words(batch["text"], lower=True)
            key, start, end = compact_windows(words, sent.value)
            row = np.searchsorted(words.starts, start, side="right") - 1
            order = np.lexsort((start, key, row))
            key, start, end, row = key[order], start[order], end[order], row[order]
            again = np.zeros(len(key), bool)
            again[1:] = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
            places = [pa.array(x - words.starts[row], pa.int32()) for x in (start, end)]
            yield pa.RecordBatch.from_arrays([pa.array(key), batch["doc_id"].take(pa.array(row)), *places, pa.array(again)], names=["key", "doc_id", "start", "end", "again"])

    windows = stored(rows.mapInArrow(placed, f"key long, doc_id {kind}, start int, end int, again boolean"), "windows")
    firsts = windows.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.count("*").alias("count")).where("count > 1")
    met = look_up(windows, stored(firsts, "first-documents")).where("doc_id != other_id or again")
    bits = F.bit_or(F.expr(f"shiftleft(1, cast(key & {KINDS - 1} as int))"))
    window = F.struct("start", "end", F.col("key").bitwiseAND(KINDS - 1).cast("int").alias("kind"))
    pairs = met.groupBy("doc_id", "other_id").agg(bits.alias("kinds"), F.collect_list(window).alias("windows"))
    pairs = pairs.where((F.bit_count("kinds") >= ENOUGH) | (F.col("kinds") >= 1 << HASHES)).drop("kinds")

    def lettered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            words = split_words(batch["text"], lower=True)
            letters = (hash_strings(words.vocabulary) % np.uint64(256)).astype(np.uint8)[words.codes].tobytes()
            texts = [letters[start:end] for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], names=["doc_id", "letters"])

    letters = stored(rows.mapInArrow(lettered, f"doc_id {kind}, letters binary"), "letters").dropDuplicates(["doc_id"])
    pairs = pairs.join(letters, "doc_id").join(letters.toDF("other_id", "other_letters"), "other_id")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            ends, values = batch["windows"].offsets.to_numpy(), batch["windows"].values
            start, end, kinds = (values.field(c).to_numpy() for c in ("start", "end", "kind"))
            itself = [a == b for a, b in zip(batch["doc_id"].to_pylist(), batch["other_id"].to_pylist())]
            for i, (text, other) in enumerate(zip(batch["letters"], batch["other_letters"])):
                own = slice(ends[i], ends[i + 1])
                text, other = (np.frombuffer(x.as_buffer(), np.uint8) for x in (text, other))
                if meet(len(text), start[own], end[own], kinds[own]):
                    found += [(i, *passage) for passage in common_passages(text, other, itself[i], percent)]
            at, *places = np.array(found, np.int64).reshape(-1, 4).T
            ids = [batch[c].take(pa.array(at)) for c in ("doc_id", "other_id")]
            yield pa.RecordBatch.from_arrays([ids[0], pa.array(places[0]), pa.array(places[1]), ids[1], pa.array(places[2])], names=["doc_id", "start", "end", "other_id", "other_start"])

    found = pairs.mapInArrow(aligned, f"doc_id {kind}, start long, end long, other_id {kind}, other_start long")
    return first_sources(found)


def first_sources(found: DataFrame) -> DataFrame:
    """``found`` without the passages that lie within one of the same document with an earlier source."""
    spans = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("other_id", "other_start", "start", "end"))).alias("spans"))
    source = lambda s: F.struct(s["other_id"], s["other_start"])
    covers = lambda t, s: (t["start"] <= s["start"]) & (t["end"] >= s["end"]) & (source(t) < source(s))
    kept = F.filter("spans", lambda s: ~F.exists("spans", lambda t: covers(t, s)))
    return spans.select("doc_id", F.inline(kept)).select("doc_id", "start", "end", "other_id", "other_start")
