"""Removal of redelivered copies.

A redelivered line is an exact copy of its first delivery and shares its
delivery number, so keeping one row per key is enough.  In batch this is a
hash aggregate on the key with a map-side pre-aggregate; in a stream the
same is done with a watermark so that the state of old keys is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_deliveries(lines: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per delivery key; copies of a row are dropped.

    Copies are exact, so removing duplicate rows over the selected columns
    (which include the key) keeps one row per key.  That is a hash aggregate
    on the whole row with a map-side pre-aggregate; ``dropDuplicates`` on the
    key alone would need a sort-based aggregate to carry string columns.
    Callers select only the columns they need first.
    """
    missing = [k for k in key if k not in lines.columns]
    if missing:
        raise ValueError(f"select the delivery key first: {missing}")
    return lines.distinct()


def distinct_deliveries_stream(
    lines: DataFrame, time_col: str, delay: str, key: Sequence[str] = ("seq",)
) -> DataFrame:
    """Streaming form of :func:`distinct_deliveries`.

    Copies must arrive within ``delay`` of the first delivery's ``time_col``;
    a key's state is dropped once the watermark passes that bound.
    """
    return lines.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(list(key))
