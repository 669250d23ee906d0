"""Services on plain text lines that run until the caller stops them.

Each function starts a query over the text files landing in a folder and
returns it running; ``query.stop()`` ends it, and starting it again with the
same folders goes on where it stopped.  A line counts from the moment it is
read.  Results are text lines under ``output``, read back with
:func:`wordtide.sinks.batches.read_text_batches`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import DEFAULT_EXCLUDED_LINE
from wordtide.sinks.batches import write_batch
from wordtide.streaming.heartbeat import live_window_counts
from wordtide.streaming.repeats import repeat_step
from wordtide.streaming.sources import text_line_stream
from wordtide.streaming.windows import print_line


def start_word_count(
    spark: SparkSession,
    input_dir: str,
    output: str,
    work_dir: str,
    size: str = "3 seconds",
    excluded: str = DEFAULT_EXCLUDED_LINE,
) -> StreamingQuery:
    """Count words per window of reading time; each closed window adds ``word count print>(word,count)`` lines."""
    lines = text_line_stream(spark, input_dir).withColumn("ts", F.current_timestamp())
    counts = live_window_counts(spark, lines, size, excluded=excluded).select(print_line().alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id, text=True)

    return _start(counts, write, work_dir)


def start_repeat_intervals(spark: SparkSession, input_dir: str, output: str, work_dir: str) -> StreamingQuery:
    """Write ``(word,seconds)`` for every word read before, with the whole seconds since then."""

    def emit(gaps: DataFrame, batch_id: int) -> None:
        line = F.concat(F.lit("("), "word", F.lit(","), F.col("gap_seconds").cast("string"), F.lit(")"))
        write_batch(gaps.select(line.alias("line")), output, batch_id, text=True)

    lines = text_line_stream(spark, input_dir)
    lines = lines.select(F.lit(0).cast("bigint").alias("seq"), F.current_timestamp().alias("arrived_at"), "text")
    return _start(lines, repeat_step(work_dir, emit), work_dir)


def _start(rows: DataFrame, write, work_dir: str) -> StreamingQuery:
    stream = rows.writeStream.outputMode("append").foreachBatch(write).trigger(processingTime="1 second")
    return stream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).start()
