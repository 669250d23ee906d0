"""Streaming jobs over the line feed and the snapshot reads.

Each job reads its table as a stream with a declared schema, runs one
streaming query with its own checkpoint, writes what the sink receives, and
returns that output read back from storage.  Run against a stored table the
input is bounded, so the jobs end by landing a closing row that flushes the
last windows (see :mod:`wordtide.streaming.runner`).  Jobs that keep running
until they are stopped are in :mod:`wordtide.plans.live_text`.

Settings default to the service's constants: 3-second arrival windows,
2-second event-time windows, the excluded line ``simple`` and a 3-second
event-time delay.  Arrival-time watermarks wait ``ARRIVAL_DELAY`` so that
redelivered copies, which arrive minutes after the first delivery, are
still on time.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import DEFAULT_EXCLUDED_LINE
from wordtide.functions.time import utc_date
from wordtide.operators.counts import top_words_per_group
from wordtide.operators.tokens import exclude_line, tokenize
from wordtide.plans.store_reports import TOKEN_TOTALS_SQL, register_token_view
from wordtide.session import run_dir
from wordtide.sinks import fs
from wordtide.sinks.batches import batch_writer, latest_per_key, read_batches, read_updates
from wordtide.sources.tables import LINE_FEED_SCHEMA, SNAPSHOTS_SCHEMA, table_path
from wordtide.streaming.event_time import DROPPED_SCHEMA, WINDOW_COUNT_SCHEMA, event_window_step
from wordtide.streaming.in_order import InOrder
from wordtide.streaming.repeats import repeat_step
from wordtide.streaming.runner import run_to_end
from wordtide.streaming.sources import closing_stream, table_stream, with_weight, write_closing_row
from wordtide.streaming.windows import print_line, read_windows, window_additions_step, windowed_array_counts

ARRIVAL_WINDOW = "3 seconds"
EVENT_WINDOW = "2 seconds"
ARRIVAL_DELAY_SECONDS = 600
ARRIVAL_DELAY = f"{ARRIVAL_DELAY_SECONDS} seconds"
SNAPSHOT_DELAY = "0 seconds"
CLOSING_AT = dt.datetime(2999, 12, 31, tzinfo=dt.timezone.utc)


class _Run:
    """Folders of one streaming run: checkpoint, control input and outputs."""

    def __init__(self, spark: SparkSession, job: str, output: str | None = None, root: str | None = None):
        self.spark = spark
        self.root = root or run_dir(spark, job)
        self.checkpoint = os.path.join(self.root, "checkpoint")
        self.control = os.path.join(self.root, "control")
        self.table = output or os.path.join(self.root, "table")
        self.text = os.path.join(self.root, "text")
        fs.mkdirs(spark, self.control)

        self.flushed = os.path.join(self.root, "flushed")
        if fs.exists(spark, self.flushed):
            raise ValueError(f"the run in {self.root} closed all its windows and cannot take new rows; run with flush=False to continue later")

    def close_with(self, schema: str, values: dict):
        def close() -> None:
            fs.mkdirs(self.spark, self.flushed)
            write_closing_row(self.spark, self.control, schema, values)

        return close

    def start(self, frame: DataFrame, writer, mode: str = "append"):
        return (
            frame.writeStream.outputMode(mode)
            .foreachBatch(writer)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )


def _feed_lines(spark: SparkSession, run: _Run, feed_path: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The feed stream and the run's closing-row stream, each with a weight."""
    data = with_weight(table_stream(spark, feed_path, LINE_FEED_SCHEMA, files_per_batch))
    control = with_weight(closing_stream(spark, run.control, LINE_FEED_SCHEMA), 0)
    return data, control


def _feed_closing(run: _Run):
    return run.close_with(
        LINE_FEED_SCHEMA, {"seq": -1, "arrived_at": CLOSING_AT, "sent_at": CLOSING_AT, "text": ""}
    )


def windowed_feed_counts(
    spark: SparkSession,
    feed_path: str,
    job: str,
    keys: tuple[str, ...] = (),
    size: str = ARRIVAL_WINDOW,
    excluded: str = DEFAULT_EXCLUDED_LINE,
    deduplicate: bool = False,
    text_lines: bool = False,
    output: str | None = None,
    work_dir: str | None = None,
    flush: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Arrival-window word counts of the feed at ``feed_path``, flushed at end of input.

    Every delivered line counts in its window, however late it is read.  With
    ``deduplicate``, copies of a line count once.
    ``work_dir`` holds the checkpoint; running again with the same folder
    resumes where the last run stopped.  With ``flush`` false the run stops
    without closing the open windows, so a later run can continue them.
    ``files_per_batch`` bounds a micro-batch.
    """
    run = _Run(spark, job, output, work_dir)
    schema = ", ".join([f"{k} bigint" for k in keys] + [WINDOW_COUNT_SCHEMA])
    delivered = os.path.join(run.root, "delivered") if deduplicate else None
    count = window_additions_step(run.table, run.text if text_lines else None, size, keys, delivered)
    step = lambda lines, batch_id, last=False: count(exclude_line(lines, excluded), batch_id, last)
    _start_in_order(run, feed_path, step, files_per_batch, flush)
    return read_windows(spark, run.table, schema, keys)


def feed_windowed_word_count(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Per 3-second arrival window and word, skipping lines exactly ``simple``; also written
    as ``word count print>(word,frequency)`` text lines."""
    out = windowed_feed_counts(spark, table_path(tables_dir, "line_feed"), "feed_windowed_word_count", text_lines=True, **settings)
    return out.select("window_start", "window_end", "word", "frequency", print_line().alias("line"))


def per_feed_windowed_word_count(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """The arrival-window count for all feeds at once, each feed's counts kept apart."""
    out = windowed_feed_counts(
        spark, table_path(tables_dir, "line_feed"), "per_feed_windowed_word_count", keys=("feed_id",), **settings
    )
    return out.select("feed_id", "window_start", "window_end", "word", "frequency")


def deduplicated_windowed_word_count(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """The arrival-window count with redelivered copies of a line counted once."""
    out = windowed_feed_counts(
        spark, table_path(tables_dir, "line_feed"), "deduplicated_windowed_word_count", deduplicate=True, **settings
    )
    return out.select("window_start", "window_end", "word", "frequency")


def snapshot_word_count(
    spark: SparkSession,
    tables_dir: str,
    size: str = EVENT_WINDOW,
    delay: str = SNAPSHOT_DELAY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per 2-second event-time window and word over whole-table reads stamped with their read time."""
    run = _Run(spark, "snapshot_word_count")
    data = with_weight(table_stream(spark, table_path(tables_dir, "snapshots"), SNAPSHOTS_SCHEMA, files_per_batch))
    control = with_weight(closing_stream(spark, run.control, SNAPSHOTS_SCHEMA), 0)
    reads = data.unionByName(control)
    counts = windowed_array_counts(reads, "taken_at", size, delay)
    closing = run.close_with(SNAPSHOTS_SCHEMA, {"snapshot_id": -1, "taken_at": CLOSING_AT, "texts": [""]})
    run_to_end(run.start(counts, batch_writer(run.table)), closing)
    return read_batches(spark, run.table, WINDOW_COUNT_SCHEMA).select(
        "window_start", "window_end", "word", "frequency"
    )


def _start_in_order(run: _Run, feed_path: str, step, files_per_batch: int | None, flush: bool) -> None:
    """Run ``step`` over the feed in order of arrival to the end of input; with ``flush``, over the newest lines too."""
    feed = table_stream(run.spark, feed_path, LINE_FEED_SCHEMA, files_per_batch)
    ordered = InOrder(step, run.root, ARRIVAL_DELAY_SECONDS)
    run_to_end(run.start(feed, ordered))
    if flush:
        fs.mkdirs(run.spark, run.flushed)
        ordered.finish(run.spark)


def _repeat_stream(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    keys: tuple[str, ...],
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    flush: bool = True,
) -> DataFrame:
    run = _Run(spark, job, root=work_dir)
    line = F.concat(F.lit("("), "word", F.lit(","), F.col("gap_seconds").cast("string"), F.lit(")"))
    emit = batch_writer(run.table, None if keys else run.text, transform=lambda gaps: gaps.withColumn("line", line))
    step = repeat_step(run.root, emit, [*keys, "word"])
    _start_in_order(run, table_path(tables_dir, "line_feed"), step, files_per_batch, flush)
    schema = "feed_id bigint, seq bigint, pos int, word string, gap_seconds bigint, line string"
    return read_batches(spark, run.table, schema)


def feed_repeat_intervals(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Every repeat of a word on the feed with the whole seconds since it was last seen,
    also written as ``(word,seconds)`` text lines.

    With ``flush`` false, the newest ten minutes wait for a later run with the same ``work_dir``.
    """
    out = _repeat_stream(spark, tables_dir, "feed_repeat_intervals", (), **settings)
    return out.select("seq", "pos", "word", "gap_seconds", "line")


def per_feed_repeat_intervals(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Every repeat of a word within one feed with the whole seconds since that feed last sent it."""
    out = _repeat_stream(spark, tables_dir, "per_feed_repeat_intervals", ("feed_id",), **settings)
    return out.select("feed_id", "seq", "pos", "word", "gap_seconds")


def sql_running_word_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-word totals of the feed by SQL over the streaming token view.

    Each micro-batch emits the totals it changed (update mode); the final
    table is, per word, the total written by the latest batch.  A run with the
    ``work_dir`` of an earlier one goes on from there.
    """
    run = _Run(spark, "sql_running_word_totals", root=work_dir)
    feed = table_stream(spark, table_path(tables_dir, "line_feed"), LINE_FEED_SCHEMA).select("text")
    register_token_view(tokenize(feed, weight="frequency"))
    totals = spark.sql(TOKEN_TOTALS_SQL).withColumn("frequency", F.col("frequency").cast("bigint"))
    run_to_end(run.start(totals, batch_writer(run.table), mode="update"))
    updates = read_updates(spark, run.table)
    if updates is None:
        return spark.createDataFrame([], "word string, frequency bigint")
    return latest_per_key(updates, ["word"]).select("word", "frequency")


def feed_line_ingest(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    delay: str = ARRIVAL_DELAY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the feed into a clean line table: one row per delivery number, partitioned by UTC arrival date.

    The file sink's commit log makes the table exactly-once across restarts.
    The checkpoint lies beside ``output``, so a later call with the same
    folder adds only what is new.
    """
    run = _Run(spark, "feed_line_ingest", output, f"{output.rstrip('/')}-run" if output else None)
    feed = table_stream(spark, table_path(tables_dir, "line_feed"), LINE_FEED_SCHEMA, files_per_batch)
    lines = feed.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["seq"])
    lines = lines.withColumn("arrival_date", utc_date("arrived_at"))
    query = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_date")
        .option("path", run.table)
        .option("checkpointLocation", run.checkpoint)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(run.table).select("seq", "feed_id", "arrived_at", "sent_at", "text", "arrival_date")


def approx_hourly_top_words(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    error: float = 0.001,
    delay: str = ARRIVAL_DELAY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The ``k`` most frequent words of each arrival hour, ranked as each hour closes.

    An open hour's state is one frequent-items sketch of fixed size, so memory
    does not grow with the hour's lines or vocabulary.  Estimates are within
    ``error`` of the hour's tokens; they are exact while the hour has fewer
    distinct words than the sketch tracks.
    """
    run = _Run(spark, "approx_hourly_top_words")
    data, control = _feed_lines(spark, run, table_path(tables_dir, "line_feed"), files_per_batch)
    cols = ["seq", "arrived_at", "text"]
    lines = data.select(*cols).unionByName(control.select(*cols))
    lines = lines.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["seq"])
    # The sketch's error is at most 3.5 tokens in as many as it tracks; half of ``error`` leaves room on both sides.
    tracked = math.ceil(7 / error)
    found = F.expr(f"approx_top_k(word, {min(100 * k, tracked)}, {tracked})").alias("found")
    hours = tokenize(lines, keep=["arrived_at"]).groupBy(F.window("arrived_at", "1 hour").alias("hour")).agg(found)

    def rank(batch: DataFrame) -> DataFrame:
        words = batch.select(F.col("hour.start").alias("hour_start"), F.inline("found").alias("word", "estimated_frequency"))
        return top_words_per_group(words, ["hour_start"], k, frequency="estimated_frequency")

    run_to_end(run.start(hours, batch_writer(run.table, transform=rank)), _feed_closing(run))
    return read_batches(
        spark, run.table, "hour_start timestamp, rank int, word string, estimated_frequency bigint"
    )


def event_time_run(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    flush: bool = True,
    size_seconds: int = 3,
    delay_seconds: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Count the feed by windows of sender event time: the counts, and the rows dropped on the way."""
    run = _Run(spark, job, root=work_dir)
    dropped = os.path.join(run.root, "dropped")
    step = event_window_step(run.root, run.table, dropped, size_seconds, delay_seconds)
    _start_in_order(run, table_path(tables_dir, "line_feed"), step, files_per_batch, flush)
    return read_batches(spark, run.table, WINDOW_COUNT_SCHEMA), read_batches(spark, dropped, DROPPED_SCHEMA)


def watermarked_window_count(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Per-word counts in 3-second windows of sender event time, with 3 seconds of delay:
    each window emitted once when it closes, rows for closed windows dropped."""
    counts, _ = event_time_run(spark, tables_dir, "watermarked_window_count", **settings)
    return counts.select("window_start", "window_end", "word", "frequency")


def late_row_side_output(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """The feed rows that the event-time count drops: untimed rows and rows whose window
    had closed when they arrived."""
    _, dropped = event_time_run(spark, tables_dir, "late_row_side_output", **settings)
    return dropped.select("seq", "feed_id", "sent_at", "arrived_at", "window_start")
