"""Time arithmetic on ``TIMESTAMP`` columns that does not depend on the session time zone.

Hours, minutes and days are aligned to the Unix epoch, so an hour or a day is
the UTC one whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, truncating any finer precision."""
    return F.unix_millis(_col(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``, as a TIMESTAMP."""
    us = F.unix_micros(_col(ts))
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    us = F.unix_micros(_col(ts))
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def whole_seconds_between(later_ms: Column, earlier_ms: Column) -> Column:
    """Whole seconds from ``earlier_ms`` to ``later_ms``, truncated toward zero."""
    diff = later_ms - earlier_ms
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("bigint")
