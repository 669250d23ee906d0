"""Streaming repeat intervals: each word's last sighting kept between micro-batches.

Within a batch the gaps come from :func:`wordtide.operators.repeats.repeat_gaps`,
which spreads a hot word over many tasks.  The lines of some hours are brought
together before they are cut into words, as tokens take far more room.  A word's first sighting in a batch is
measured against a table of last sightings.  Each batch adds the words it saw to
that table; every ``MERGE_EVERY`` batches the whole table is written anew, so
reading it never takes more than that many folders.  Sightings never expire: a
word seen once long ago still yields a gap when it returns.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.repeats import repeat_gaps
from wordtide.operators.tokens import drop_blank, tokenize
from wordtide.sinks.batches import read_batches, write_batch
from wordtide.streaming.windows import gather_windows

MERGE_EVERY = 20


def repeat_step(
    root: str, emit: Callable[[DataFrame, int], None], keys: Sequence[str] = ("word",)
) -> Callable[..., None]:
    """A step that passes every repeat in its lines to ``emit(gaps, batch_id)``.

    Lines have seq, arrived_at, text and the ``keys`` other than word.  Gaps
    have the ``keys``, seq, pos and gap_seconds; a line that comes after later
    ones of its word is given a gap of 0.
    """
    table = os.path.join(root, "last-seen")
    keys = list(keys)
    line_keys = [k for k in keys if k != "word"]

    def step(lines: DataFrame, batch_id: int, last: bool = False) -> None:
        tokens = tokenize(drop_blank(lines), keep=[*line_keys, "seq", "arrived_at"], pos="pos")
        types = {f.name: f.dataType.simpleString() for f in tokens.schema.fields}
        schema = ", ".join([f"{k} {types[k]}" for k in keys] + ["last_ms bigint"])
        merged = max(batch_id - 1, 0) // MERGE_EVERY * MERGE_EVERY
        seen = read_batches(lines.sparkSession, table, schema, range(merged, batch_id))
        gathered = gather_windows(drop_blank(lines), "6 hours" if line_keys else "1 hour", line_keys)
        gathered = tokenize(gathered, keep=[*line_keys, "seq", "arrived_at", "window_start"], pos="pos")
        gaps = repeat_gaps(gathered, "arrived_at", keys=keys, seen=seen, bucket="window_start")
        emit(gaps.select(*keys, "seq", "pos", F.greatest("gap_seconds", F.lit(0)).alias("gap_seconds")), batch_id)

        latest = tokens.select(*keys, F.unix_millis("arrived_at").alias("last_ms"))
        if batch_id % MERGE_EVERY == 0:
            latest = latest.unionByName(seen)
        write_batch(latest.groupBy(*keys).agg(F.max("last_ms").alias("last_ms")), table, batch_id)

    return step
