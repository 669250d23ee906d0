"""Repeat intervals over stored history: for each repeat of a word, the whole
seconds since its previous sighting.

The natural plan, ``lag`` over a window partitioned by word, sorts every
sighting of a word in one task; a word holding a third of all tokens would
then be one straggler task.  Here time is first cut into buckets, and the
window runs per (word, bucket), which spreads a hot word over as many tasks as
it has buckets.  Only the first sighting of each (word, bucket) needs the last
sighting of the word's previous non-empty bucket, so only these, one row per
(word, bucket), move a second time.  The result is exact whatever the bucket size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.time import epoch_millis, whole_seconds_between

DEFAULT_BUCKET_SECONDS = 60


def repeat_gaps(
    tokens: DataFrame,
    time_col: str,
    tiebreak: Sequence[str] = ("seq", "pos"),
    keys: Sequence[str] = ("word",),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    seen: DataFrame | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Rows of ``tokens`` that repeat an earlier token with the same ``keys``, plus ``gap_seconds``.

    Sightings are ordered by ``time_col``, then by ``tiebreak``.
    ``gap_seconds`` is the difference of the two times, each truncated to
    milliseconds, divided by 1000 and truncated.  First sightings give no row, unless ``seen`` (``keys``, last_ms)
    has earlier ones.  ``bucket`` names a column with the start of each token's time bucket, if there is one.
    """
    keys = list(keys)
    order = [time_col, *tiebreak]
    t = tokens.withColumn("_ms", epoch_millis(time_col))
    if bucket is None:
        bucket = "_bucket"
        t = t.withColumn(bucket, F.floor(F.col("_ms") / F.lit(bucket_seconds * 1000)).cast("bigint"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = t.withColumn("_before_ms", F.lag("_ms").over(within)).withColumn("_last_ms", F.last("_ms").over(whole))
    firsts = t.where(F.col("_before_ms").isNull()).drop("_before_ms")
    if seen is not None:  # in a bucket before all others
        firsts = firsts.unionByName(seen.select(*keys, F.col("last_ms").alias("_last_ms")), allowMissingColumns=True)
    # The last sighting in the previous non-empty bucket of the same keys; its times are all earlier.
    firsts = firsts.withColumn("_before_ms", F.lag("_last_ms").over(Window.partitionBy(*keys).orderBy(bucket, "_last_ms")))
    gap = whole_seconds_between(F.col("_ms"), F.col("_before_ms")).alias("gap_seconds")
    repeats = [rows.where("_before_ms is not null and _ms is not null").select(*tokens.columns, gap) for rows in (t, firsts)]
    return repeats[0].unionByName(repeats[1])
