"""Streaming word counts in tumbling windows.

Lines carry a ``weight`` (1 for data, 0 for closing rows).  Tokens are
windowed on an event or arrival time with a watermark, the weights are summed
per window and word, and groups that sum to 0 are dropped after the
aggregate.  The closing row therefore moves the watermark without adding a
count, and because it is only removed above the aggregate, no filter can be
pushed beneath the watermark and hide it.

A watermark drops what comes after its window closed.  Where every line must
count, however late, :func:`window_additions_step` writes the counts of each
batch as additions to their windows instead, and :func:`read_windows` sums them.

Short windows hold few words twice, so their tokens take far more room than
their lines.  The lines of a window are therefore brought together first and
cut into words where they are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counts import windowed_word_counts, word_counts
from wordtide.operators.tokens import explode_lines, tokenize
from wordtide.sinks.batches import BATCH_COL, read_updates, write_batch

BUSY_WINDOW = 250_000  # lines
TASK_TEXT = 8 << 20  # bytes; its words take some twenty times as much memory while they are counted
SORTED_TEXT = 2 << 20  # bytes in a task or joined window whose words are sorted, which takes more memory than counting
MOST_REOPENED = 100_000  # windows that every task can hold a list of


def windowed_stream_counts(
    lines: DataFrame,
    time_col: str,
    size: str,
    delay: str,
    keys: Sequence[str] = (),
    watermarked: bool = False,
) -> DataFrame:
    """Append-mode window counts of the weighted ``lines`` stream.

    Set ``watermarked`` when the watermark was already declared on the
    lines (for example before removing copies).
    """
    tokens = tokenize(lines, keep=[*keys, time_col, "weight"])
    if not watermarked:
        tokens = tokens.withWatermark(time_col, delay)
    return windowed_word_counts(tokens, time_col, size, keys=keys, weight="weight")


def windowed_array_counts(reads: DataFrame, time_col: str, size: str, delay: str, texts: str = "texts") -> DataFrame:
    """Window counts over a stream of rows holding arrays of lines, all stamped ``time_col``."""
    lines = explode_lines(reads, texts, keep=[time_col, "weight"])
    return windowed_stream_counts(lines, time_col, size, delay)


def print_line(prefix: str = "word count print>") -> F.Column:
    """``prefix(word,frequency)`` with nothing added between the parts."""
    return F.concat(F.lit(prefix + "("), F.col("word"), F.lit(","), F.col("frequency").cast("string"), F.lit(")"))


def summed_windows(additions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per window, ``keys`` and word of ``additions``, with all that was added to it."""
    return additions.groupBy(*keys, "window_start", "window_end", "word").agg(F.sum("frequency").alias("frequency"))


def read_windows(spark: SparkSession, table: str, schema: str, keys: Sequence[str] = ()) -> DataFrame:
    """The word counts of all windows that :func:`window_additions_step` wrote to ``table``.

    One batch writes most windows whole.  Only those that more batches added to are summed, while they are few.
    """
    additions = read_updates(spark, table)
    if additions is None:
        return spark.createDataFrame([], schema)
    batches = additions.groupBy("window_start").agg(F.min(BATCH_COL).alias("first"), F.max(BATCH_COL).alias("last"))
    reopened = batches.where("first < last").select("window_start")
    rows = additions.drop(BATCH_COL)
    if reopened.limit(MOST_REOPENED + 1).count() > MOST_REOPENED:
        return summed_windows(rows, keys)
    reopened = F.broadcast(reopened)
    sums = summed_windows(rows.join(reopened, "window_start", "left_semi"), keys)
    return rows.join(reopened, "window_start", "left_anti").unionByName(sums)


def gather_windows(
    lines: DataFrame, size: str, keys: Sequence[str] = (), time_col: str = "arrived_at", join: bool = False
) -> DataFrame:
    """``lines`` with the ``window_start`` of their ``time_col``, those of each window and ``keys`` in one partition.

    If a window has more lines than one task should take, all stay where they are.
    Much text is dealt to as many partitions as it needs for the words of each to be counted in memory.
    Spark would choose fewer, by the size of the lines, and write words to disk while it counts them.

    With ``join``, windows are longer than ``size``, such as "1 hour", as far as even the fullest fits a task.  That
    suits steps that sort words and move some for each window, with a result that doesn't depend on the windows.
    """
    windowed = lines.withColumn("window_start", F.window(time_col, size)["start"])
    sizes = windowed.groupBy(*keys, "window_start").agg(F.count("*").alias("lines"), F.sum(F.octet_length("text")).alias("text"))
    busiest, fullest, text = sizes.agg(F.max("lines"), F.max("text"), F.sum("text")).first()
    if (busiest or 0) > BUSY_WINDOW:
        return windowed
    joined = min(SORTED_TEXT // (fullest or SORTED_TEXT), BUSY_WINDOW // (busiest or BUSY_WINDOW))
    if join and joined > 1:
        number, unit = size.split()
        windowed = lines.withColumn("window_start", F.window(time_col, f"{int(number) * joined} {unit}")["start"])
    tasks = (text or 0) // (SORTED_TEXT if join else TASK_TEXT) + 1
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return windowed.repartition(*keys, "window_start")
    return windowed.repartition(tasks, *keys, "window_start")


def window_additions_step(
    table: str, text: str | None, size: str, keys: Sequence[str] = (), delivered: str | None = None
) -> Callable[..., None]:
    """A step that writes what each batch of lines adds to the word counts of its arrival windows to ``table``.

    With ``text``, it also writes a printed line for each count as it then
    stands.  A window that late lines add to is printed once more with its new
    counts.  For that, only counts as old as the latest lines are read again.

    With ``delivered``, a table of the lines counted so far, copies of a line
    count once, however late they come.  A copy has the ``seq`` and the arrival time of its line.
    """

    def step(lines: DataFrame, batch_id: int, last: bool = False) -> None:
        if delivered is None:
            gathered = gather_windows(lines.select(*keys, "arrived_at", "text"), size, keys)
        else:
            gathered = first_copies(gather_windows(with_delivered(lines, delivered, batch_id, keys), size, keys), keys)
        counts = word_counts(tokenize(gathered, keep=[*keys, "window_start"]), [*keys, "window_start"])
        window_end = (F.col("window_start") + F.expr(f"interval {size}")).alias("window_end")
        write(counts.select(*keys, "window_start", window_end, "word", "frequency"), batch_id)
        if delivered is not None:
            write_batch(lines.select("seq", "arrived_at", *keys), delivered, batch_id)

    def write(added: DataFrame, batch_id: int) -> None:
        if text is None:
            write_batch(added, table, batch_id)
            return
        added = added.persist()
        try:
            counts, before = added, read_updates(added.sparkSession, table)
            oldest = added.agg(F.min("window_start")).first()[0]
            if before is not None and oldest is not None:
                before = before.where((F.col("window_start") >= F.lit(oldest)) & (F.col(BATCH_COL) < batch_id)).select(added.columns)
                revised = before.join(added, [*keys, "window_start", "word"], "left_semi")
                counts = summed_windows(added.unionByName(revised), keys)
            write_batch(counts.select(print_line().alias("line")), text, batch_id, text=True)
            write_batch(added, table, batch_id)
        finally:
            added.unpersist()

    return step


def with_delivered(lines: DataFrame, delivered: str, batch_id: int, keys: Sequence[str] = ()) -> DataFrame:
    """``lines``, and without text those in ``delivered`` by earlier batches that they may be copies of."""
    lines = lines.select(*keys, "seq", "arrived_at", "text", F.lit(False).alias("counted"))
    before, oldest = read_updates(lines.sparkSession, delivered), lines.agg(F.min("arrived_at")).first()[0]
    if before is None or oldest is None:
        return lines
    before = before.where((F.col("arrived_at") >= F.lit(oldest)) & (F.col(BATCH_COL) < batch_id)).drop(BATCH_COL)
    return lines.unionByName(before.withColumn("counted", F.lit(True)), allowMissingColumns=True)


def first_copies(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row for each ``seq`` of a window that has not been counted."""
    copies = lines.groupBy(*keys, "window_start", "seq").agg(F.max("text").alias("text"), F.bool_or("counted").alias("counted"))
    return copies.where(~F.col("counted"))
