"""Running a streaming query over bounded input to completion.

A replay of stored rows ends when the source has nothing new.  Append-mode
windows only close when the watermark passes them, and the watermark only
moves with data, so the runner lands a closing row (an event far in the
future, weight 0) after the data; the windows it closes are emitted by the
no-data batch Spark runs next.  ``processAllAvailable`` returns only after
that batch, so the sink is complete when :func:`run_to_end` returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery, close: Callable[[], None] | None = None) -> None:
    """Drain ``query``'s sources, then land the closing input (if any), drain again and stop."""
    try:
        query.processAllAvailable()
        if close is not None:
            close()
            query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
