"""Pack tokenized documents into training sequences of several context sizes.

Documents are routed to context-size tiers by length.  A window of a tier
starts with its longest waiting piece; its gap is filled with the longest
shorter pieces that fit and, last, with a cut piece, so every window but the
last open one of a partition is exactly full.  Each input partition is packed
where it is read: nothing is shuffled, and the only padding is that of one
open window per partition.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wordtide.llm.arrays import ragged, slices

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 64 * 2048
# The split pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # one id of its own, the first after the ranked ones
# White space around a space that the pattern does not always cut in front of that space, or the end mark.
RUNS = r"<\|endoftext\|>|  |[\s\v\x{85}\p{Z}] [\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}] $"


class SpaceCachedBpe:
    """Byte-level BPE that encodes each distinct space-separated piece of a batch once."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.encode = partial(encoding.encode, allowed_special="all")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, RUNS).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        encoded = lists.flatten().dictionary_encode()
        codes, firsts = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(sizes) - sizes
        # No space stands before a text's first piece, so each has an entry of its own.
        alone = [text if odd else None for text, odd in zip(texts.to_pylist(), whole)] if whole.any() else [None] * len(texts)
        heads = encoded.dictionary.take(pa.array(codes[firsts])).to_pylist()
        ids = [self.encode(" " + piece) for piece in encoded.dictionary.to_pylist()]
        ids += [self.encode(head if text is None else text) for head, text in zip(heads, alone)]
        codes[firsts] = len(encoded.dictionary) + np.arange(len(texts))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        table = np.fromiter((i for own in ids for i in own), np.uint32, int(lengths.sum()))
        own = lengths[codes]
        ends = np.cumsum(own)
        return table[ragged((np.cumsum(lengths) - lengths)[codes], own)], np.concatenate([[0], ends[firsts + sizes - 1]])


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: str) -> SpaceCachedBpe:
    return SpaceCachedBpe(ranks_file)


class Pool:
    """Pieces (document, start, length) by length; finds the longest one that fits a gap."""

    def __init__(self):
        self.pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.present = 0  # bit n is set while a piece of length n waits

    def add(self, doc: int, start: int, length: int) -> None:
        self.pieces[length].append((doc, start))
        self.present |= 1 << length

    def take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.pieces[length].pop()
        if not self.pieces[length]:
            self.present ^= 1 << length
        return doc, start, length

    def fitting(self, gap: int) -> int:
        """Length of the longest piece of at most ``gap`` ids, or 0."""
        return (self.present & ((2 << gap) - 1)).bit_length() - 1 if self.present & ((2 << gap) - 1) else 0

    def shortest(self) -> int:
        return (self.present & -self.present).bit_length() - 1


def fill_windows(lengths: np.ndarray, tiers: tuple[int, ...], window: tuple[int, int, int], number: int):
    """Place documents of ``lengths``: rows (doc, start, length, sequence, offset), and the open window.

    ``window`` is (sequence, size, used) of a window left open by earlier
    documents, with size 0 if there is none; ``number`` is the next sequence.
    """
    pool, placed, top = Pool(), [], tiers[-1]
    for doc, length in enumerate(lengths.tolist()):
        whole = length - length % top
        for start in range(0, whole, top):
            placed.append((doc, start, top, number, 0))
            number += 1
        if length > whole:
            pool.add(doc, whole, length - whole)
    sequence, size, used = window
    while pool.present:
        if not size:
            longest = pool.present.bit_length() - 1
            sequence, size, used, number = number, next(t for t in tiers if t >= longest), 0, number + 1
        gap = size - used
        if fits := pool.fitting(gap):
            doc, start, length = pool.take(fits)
        else:  # cut the shortest waiting piece
            doc, start, rest = pool.take(pool.shortest())
            length = gap
            pool.add(doc, start + gap, rest - gap)
        placed.append((doc, start, length, sequence, used))
        used += length
        if used == size:
            size = 0
    return placed, (sequence, size, used), number


def pack(
    docs: DataFrame,
    encoder: Callable[[], Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]],
    end_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: document, start, length, crc32 of its ids, sequence, offset and step group.

    ``encoder()`` runs once per task and returns the tokenizer.  ``end_id``
    closes every document; a null or empty text is that id alone.  Repeated
    rows and null ids are packed as rows of their own.  Sequences of a step
    group hold about 64 windows' worth of ids, with all tiers dealt evenly.
    An empty table gives no rows; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "step_group"]
    schema = StructType([rows.schema["doc_id"], *(StructField(name, LongType()) for name in names)])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, base = encoder(), TaskContext.get().partitionId() << 33
        window, number, group, carried = (0, 0, 0), 0, 0, 0
        for batch in slices(batches):
            ids, starts = encode(batch["text"])
            lengths, opened = np.diff(starts) + 1, window
            placed, window, number = fill_windows(lengths, tiers, window, number)
            doc, start, length, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
            raw = np.insert(ids, starts[1:], end_id).astype("<u4")
            first = (starts[:-1] + np.arange(len(lengths)))[doc] + start
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            # Sequences by size, dealt to the groups in turn: each group gets its share of every tier.
            own, inverse = np.unique(sequence, return_inverse=True)
            held = np.bincount(inverse, weights=length)
            groups = max(1, round(held.sum() / STEP_TOKENS))
            turn = np.empty(len(own), np.int64)
            turn[np.argsort(-held, kind="stable")] = np.arange(len(own)) % groups
            turn += group
            if opened[1]:
                turn[own == opened[0]] = carried  # a window goes on in its group
            if window[1]:
                carried = int(turn[own == window[0]][0])
            columns = [start, length, crc, lengths[doc], base + sequence, offset, base + turn[inverse]]
            group += groups
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in columns)], names=["doc_id", *names])

    return rows.mapInArrow(packed, schema)


def byte_bpe_encoder(tokenizer_dir: str | None = None) -> Callable[[], SpaceCachedBpe]:
    """The 50k byte-level BPE of ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    return partial(byte_bpe, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
