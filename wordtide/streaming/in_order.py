"""Lines of a stream handed on in order of arrival time, however they were batched.

Micro-batches cut the feed anywhere, and redelivered copies come some minutes
after the first delivery.  :class:`InOrder` therefore keeps back the lines of
the latest minutes and hands on only those older than the delay, so a step
that compares a line with earlier ones gives the same rows for one large batch
and for many small ones.  A line that comes later than the delay is handed on
with the next lines.

The lines kept back are written with the batch that left them.  A batch that
Spark replays reads what the batch before it left, so it repeats itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sinks.batches import last_batch, read_updates, write_batch

MINUTE_US = 60_000_000


class InOrder:
    """A ``foreachBatch`` function that calls ``step(lines, batch_id, last)`` with lines in order of ``arrived_at``."""

    def __init__(self, step: Callable[[DataFrame, int, bool], None], root: str, delay_seconds: int):
        self.step = step
        self.held = os.path.join(root, "held")
        self.delay_us = delay_seconds * 1_000_000

    def __call__(self, batch: DataFrame, batch_id: int, last: bool = False) -> None:
        before = read_updates(batch.sparkSession, self.held, [batch_id - 1])
        lines = (batch if before is None else batch.unionByName(before.select(batch.columns))).persist()
        try:
            at = F.unix_micros("arrived_at")
            newest = lines.agg(F.max(at)).first()[0] or 0
            # Whole minutes only, so that what is known of a minute is complete.
            cut = (newest - self.delay_us) // MINUTE_US * MINUTE_US
            self.step(lines if last else lines.where(at < cut), batch_id, last)
            write_batch(lines.where(F.lit(not last) & (at >= cut)), self.held, batch_id)
        finally:
            lines.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Hand on what is still kept back; the stream must have stopped for good."""
        batch_id = last_batch(spark, self.held)
        if batch_id is not None:
            self(read_updates(spark, self.held, [batch_id]).drop("batch_id").where("false"), batch_id + 1, last=True)
