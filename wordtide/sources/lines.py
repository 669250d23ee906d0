"""Small line sources: literal lines and snapshot stamping.

``literal_lines`` turns strings held by the caller into a bounded frame of
lines, as a demo or test source.  ``stamp_snapshot`` gives every line of one
whole-table read the read's single timestamp, captured once, so the lines can
be windowed on event time like any stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_lines(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """A bounded frame with one row per given string, column ``text``."""
    return spark.createDataFrame([(t,) for t in texts], "text string")


def stamp_snapshot(lines: DataFrame, taken_at: dt.datetime | None = None, ts: str = "ts") -> DataFrame:
    """Give every row of one read the same timestamp ``taken_at`` (now, if not given).

    The time is fixed when the frame is built, not when it is evaluated, so a
    recomputed partition keeps the same stamp.
    """
    moment = taken_at or dt.datetime.now(dt.timezone.utc)
    return lines.withColumn(ts, F.lit(moment).cast("timestamp"))
