"""Score texts by a subword language model that sums over all segmentations.

The pieces come from an existing subword vocabulary; their probabilities are
learned from the corpus: every distinct word is segmented once and weighted by
how often it occurs.  A word's probability is the sum over
all ways to cut it into pieces (a forward recursion in log space), and a text
is its words and one end symbol, drawn independently.

Beside that model stands a smoothed word unigram model as a base line.  Its
counts are exact.  Words that make up at least a millionth of all tokens, of
which there can be no more than a million, go to every task; the rest are
joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import hash_strings, mix, slices, split_words
from wordtide.llm.stored import stored

END = "\n"  # stands for the end of a text; no word holds a line break
FREQUENT = 1e-6
SPACE = "▁"  # the vocabulary's mark of a word start
BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@lru_cache(maxsize=2)
def segmenter(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def count_words(docs: DataFrame, trained: Column) -> DataFrame:
    """Every word with its count over the rows where ``trained`` holds, and END once per text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], lower=True)
            learned = batch["trained"].to_numpy(zero_copy_only=False).astype(float)
            count = np.bincount(words.codes, learned[words.rows], len(words.vocabulary))
            used = np.bincount(words.codes, minlength=len(words.vocabulary)) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.vocabulary.filter(pa.array(used)), pa.array([END])]), pa.array(np.append(count[used], learned.sum()).astype(np.int64))],
                names=["word", "count"],
            )

    rows = docs.select(trained.alias("trained"), "text")
    return rows.mapInArrow(counted, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def count_pieces(words: DataFrame, size: int, count: Callable[[pa.Array, np.ndarray], np.ndarray]) -> np.ndarray:
    """``count(words, counts)`` summed over all words: a number for each of ``size`` pieces; END's count stands last."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for batch in batches:
            end = pc.equal(batch["word"], END)
            batch_counts = batch["count"].to_numpy()
            total[size] += batch_counts[end.to_numpy(zero_copy_only=False)].sum()
            inner = pc.invert(end)
            total[:size] += count(batch["word"].filter(inner), batch_counts[inner.to_numpy(zero_copy_only=False)])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["piece", "count"])

    # One row per piece and task; whole sums first, so that the order of adding does not matter.
    kind = "piece long, count double"
    rows = words.where(F.col("count") > 0).mapInArrow(pieces, kind).groupBy("piece").agg(F.sum(F.col("count").cast("decimal(30,6)")).alias("count"))
    found = rows.select("piece", F.col("count").cast("double")).toPandas()
    out = np.zeros(size + 1)
    out[found["piece"]] = found["count"]
    return out


def learn_pieces(words: DataFrame, model_file: str, rounds: int) -> Lattice:
    """Piece probabilities: counts in the vocabulary's own segmentations, then ``rounds`` of expectation-maximisation."""
    model = segmenter(model_file)
    vocabulary = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    size = len(vocabulary)

    def segmented(words: pa.Array, counts: np.ndarray) -> np.ndarray:
        ids = segmenter(model_file).encode(words.to_pylist(), num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.bincount(np.fromiter((i for own in ids for i in own), np.int64, int(lengths.sum())), np.repeat(counts, lengths), size)

    lattice = Lattice(vocabulary, count_pieces(words, size, segmented))
    for _ in range(rounds):

        def expected(words: pa.Array, counts: np.ndarray, lattice: Lattice = lattice) -> np.ndarray:
            out = np.zeros(size)
            for at, points in same_length(words):
                out[lattice.ids] += lattice.expected(points, counts[at])
            return out

        lattice = Lattice(vocabulary, count_pieces(words, size, expected))
    return lattice


class Lattice:
    """Log probabilities of words, summed over all segmentations into known pieces.

    ``counts`` holds how often each piece occurs and, last, the end of a text.
    A character that is no piece costs as much as its bytes, each as likely as
    a piece that was never seen.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray):
        smoothed = counts + 0.1
        logs = np.log(smoothed / smoothed.sum())
        self.end, self.unseen = logs[-1] / np.log(10), float(np.log(0.1 / smoothed.sum()))
        known = [i for i, piece in enumerate(pieces) if piece and not (piece[0] == "<" and piece[-1] == ">")]
        self.longest = max((len(pieces[i]) for i in known), default=1)
        points = (np.frombuffer(pieces[i].encode("utf-32-le"), np.uint32)[None] for i in known)
        keys = np.array([mix(self.prefixes(x)[:, -1] + np.uint64(x.size))[0] for x in points], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(known)[order]
        self.logs = logs[self.ids]
        self.seen = np.zeros(1 << 22, bool)  # rules out most substrings before the search
        self.seen[self.keys >> np.uint64(42)] = True

    @staticmethod
    def prefixes(points: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all prefixes of each row, the empty one first."""
        out = np.zeros((points.shape[0], points.shape[1] + 1), np.uint64)
        steps = np.arange(points.shape[1]) > 0
        up, down = (np.cumprod(np.where(steps, base, np.uint64(1)), dtype=np.uint64) for base in (BASE, INVERSE))
        # sum(letter[k] * BASE ** (n - 1 - k)), with the power split in two so that it is one running sum.
        out[:, 1:] = np.cumsum(mix(points.astype(np.uint64)) * down, axis=1, dtype=np.uint64) * up
        return out

    def edges(self, points: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces from ``start`` to ``end``: the rows that have one, its position in ``keys`` (or -1) and its log."""
        hashes = self.prefixes(points)
        powers = np.cumprod(np.full(self.longest, BASE), dtype=np.uint64)
        for end in range(1, points.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                key = mix(hashes[:, end] - hashes[:, start] * powers[end - start - 1] + np.uint64(end - start))
                rows = np.flatnonzero(self.seen[key >> np.uint64(42)])
                at = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                known = self.keys[at] == key[rows]
                rows, at = rows[known], at[known]
                if len(rows):
                    yield start, end, rows, at, self.logs[at]
                if end == start + 1 and len(rows) < len(points):
                    rest = np.delete(np.arange(len(points)), rows)
                    yield start, end, rest, np.full(len(rest), -1), byte_widths(points[rest, start]) * self.unseen

    def forward(self, points: np.ndarray, edges: Iterable) -> np.ndarray:
        """Log probability of every prefix of the rows of ``points``."""
        out = np.full((points.shape[1] + 1, points.shape[0]), -np.inf)
        out[0] = 0
        for start, end, rows, _, log in edges:
            out[end, rows] = np.logaddexp(out[end, rows], out[start, rows] + log)
        return out

    def chain(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All edges of one word by their end: start, end, position in ``keys`` (or -1) and log.

        It looks up one piece length at a time for the whole word, so it suits
        long words, such as text without spaces.
        """
        hashes, parts = self.prefixes(points[None])[0], []
        powers = np.cumprod(np.full(self.longest, BASE), dtype=np.uint64)
        for width in range(1, min(self.longest, len(points)) + 1):
            key = mix(hashes[width:] - hashes[:-width] * powers[width - 1] + np.uint64(width))
            starts = np.flatnonzero(self.seen[key >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.keys, key[starts]), len(self.keys) - 1)
            known = self.keys[at] == key[starts]
            starts, at = starts[known], at[known]
            parts.append((starts, starts + width, at, self.logs[at]))
            if width == 1:
                rest = np.delete(np.arange(len(points)), starts)
                parts.append((rest, rest + 1, np.full(len(rest), -1), byte_widths(points[rest]) * self.unseen))
        edges = [np.concatenate(column) for column in zip(*parts)]
        order = np.argsort(edges[1], kind="stable")
        return tuple(column[order] for column in edges)

    def expected(self, points: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece of ``keys`` is expected in ``counts`` copies of the rows."""
        if len(points) < points.shape[1]:
            return sum(self.expected_in_chain(own, count) for own, count in zip(points, counts))
        edges = list(self.edges(points))
        forward = self.forward(points, edges)
        backward = np.full(forward.shape, -np.inf)
        backward[-1] = 0
        out = np.zeros(len(self.keys) + 1)
        for start, end, rows, at, log in reversed(edges):
            after = backward[end, rows] + log
            backward[start, rows] = np.logaddexp(backward[start, rows], after)
            share = np.exp(forward[start, rows] + after - forward[-1, rows]) * counts[rows]
            out += np.bincount(at + 1, share, len(out))
        return out[1:]

    def expected_in_chain(self, points: np.ndarray, count: float) -> np.ndarray:
        """:meth:`expected` for one word."""
        starts, ends, at, logs = self.chain(points)
        forward = summed_paths(starts, ends, logs, len(points))
        n = len(points)
        backward = summed_paths(n - ends[::-1], n - starts[::-1], logs[::-1], n)[::-1]
        share = np.exp(forward[starts] + logs + backward[ends] - forward[-1]) * count
        return np.bincount(at + 1, share, len(self.keys) + 1)[1:]

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Log10 probability of each word."""
        out = np.zeros(len(words))
        for at, points in same_length(words):
            if len(points) < points.shape[1]:
                for row, own in zip(at, points):
                    starts, ends, _, logs = self.chain(own)
                    out[row] = summed_paths(starts, ends, logs, len(own))[-1] / np.log(10)
                continue
            out[at] = self.forward(points, self.edges(points))[-1] / np.log(10)
        return out


def byte_widths(points: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of each code point."""
    return 1 + (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)


def summed_paths(starts: np.ndarray, ends: np.ndarray, logs: np.ndarray, size: int) -> np.ndarray:
    """Log of the sum over all paths from 0 to every place up to ``size``, for edges in the order of their starts or ends."""
    out = [0.0] + [-inf] * size
    for start, end, log in zip(starts.tolist(), ends.tolist(), logs.tolist()):
        more, less = out[end], out[start] + log
        if more < less:
            more, less = less, more
        out[end] = more + log1p(exp(less - more))
    return np.array(out)


def same_length(words: pa.Array, most: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of up to ``most`` words of one length, and their code points with the word mark in front."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    text = np.frombuffer("".join(words.take(pa.array(order)).to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths[order], dtype=np.int64)
    for size, first, many in zip(*(x.tolist() for x in np.unique(lengths[order], return_index=True, return_counts=True))):
        for at in range(first, first + many if size else first, most):
            count = min(most, first + many - at)
            points = text[ends[at] - size : ends[at] - size + size * count].reshape(count, size)
            yield order[at : at + count], np.concatenate([np.full((count, 1), ord(SPACE), np.uint32), points], axis=1)


def score(docs: DataFrame, trained: Column, model_file: str, rounds: int = 1) -> DataFrame:
    """Every row's doc_id with its token counts and two log10 probabilities.

    Columns: doc_id, trained, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word unigrams, add-0.1 smoothing) and score (the
    subword model).  A null or empty text is its end symbol alone.  Repeated
    rows are scored one by one.  Where ``trained`` is null the row isn't
    learned from.  An empty table gives no rows.
    """
    trained = F.coalesce(trained, F.lit(False))
    words = stored(count_words(docs, trained), "word-counts")
    count = F.col("count")
    total, distinct, ends = (x or 0 for x in words.agg(F.sum(count), F.count_if(count > 0), F.sum(F.when(F.col("word") == END, count))).first())
    lattice = learn_pieces(words, model_file, rounds)

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lattice(batch["word"]))], names=["word", "count", "log"])

    words = stored(words.where(F.col("word") != END).mapInArrow(priced, "word string, count long, log double"), "word-scores")
    least = max(2, total * FREQUENT)
    often = words.where(count >= least).toArrow().combine_chunks()  # at most 1 / FREQUENT rows
    keys = hash_strings(often["word"].chunk(0)) if len(often) else np.empty(0, np.uint64)
    order = np.argsort(keys)
    # The last entry stands for words that are joined instead.
    table = (keys[order], np.append(np.log10(often["count"].to_numpy()[order] + 0.1), 0.0), np.append(often["log"].to_numpy()[order], 0.0))
    sent = docs.sparkSession.sparkContext.broadcast(table)
    names = ["row", "word", "doc_id", "trained", "n_tokens", "known", "base", "score"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the sums over its frequent words, and a row for each of its other words."""
        keys, base, log = sent.value
        for batch in slices(batches):
            words, n = split_words(batch["text"], lower=True), len(batch)
            hashes = hash_strings(words.vocabulary)
            at = np.searchsorted(keys, hashes)
            at = np.where(np.append(keys, np.uint64(0))[at] == hashes, at, len(keys))[words.codes]
            rows, rare = words.rows, at == len(keys)
            own = [
                batch["doc_id"],
                batch["trained"],
                pa.array(words.counts + 1, pa.int64()),
                pa.array(np.bincount(rows[~rare], minlength=n), pa.int64()),
                pa.array(np.bincount(rows, base[at], n), pa.float64()),
                pa.array(np.bincount(rows, log[at], n), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.nulls(n, pa.string()), *own], names=names)
            rest = [batch["row"].take(pa.array(rows[rare])), words.vocabulary.take(pa.array(words.codes[rare]))]
            yield pa.RecordBatch.from_arrays([*rest, *(pa.nulls(len(rest[0]), x.type) for x in own)], names=names)

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", trained.alias("trained"), "text").mapInArrow(
        parts,
        f"row long, word string, doc_id {dict(docs.dtypes)['doc_id']}, trained boolean, n_tokens long, known long, base double, score double",
    )
    # A text's own row joins nothing: its key starts with a line break, which no word holds.
    found = found.withColumn("word", F.coalesce("word", F.concat(F.lit("\n#"), F.col("row"))))
    return (
        found.join(words.where(count < least), "word", "left")
        .groupBy("row")
        .agg(*(F.max(c).alias(c) for c in names[2:5]), F.sum(F.coalesce("known", (count > 0).cast("long"))).alias("known"),
             F.sum(F.coalesce("base", F.log10(count + 0.1))).alias("base"), F.sum(F.coalesce("score", "log")).alias("score"))
        .select(
            "doc_id",
            "trained",
            "n_tokens",
            (F.col("known") + int(ends > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + float(np.log10(ends + 0.1)) - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
            (F.col("score") + float(lattice.end)).alias("score"),
        )
    )
