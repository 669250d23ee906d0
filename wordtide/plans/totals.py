"""Per-word totals tables kept up to date by merges and incremental runs.

Both jobs keep their table as committed versions (see
:mod:`wordtide.sinks.versioned`): a run writes the new totals next to the old
ones and commits them, with any bookkeeping such as the high-water id, in one
marker.  A failed run is invisible, and repeating it counts nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize
from wordtide.plans.sink_reports import latest_per_word
from wordtide.plans.store_reports import store_word_count
from wordtide.session import run_dir
from wordtide.sinks import versioned
from wordtide.sources import tables


def merge_counts(target: DataFrame, source: DataFrame, merge_time=None) -> DataFrame:
    """Upsert ``source`` counts into ``target`` totals.

    A word of the source takes the source frequency, ``updated`` true and the
    merge time; a word only in the target keeps its row with ``updated`` false.
    """
    merge_time = F.current_timestamp() if merge_time is None else merge_time
    t = target.select("word", F.col("frequency").cast("bigint").alias("t_freq"), F.col("create_time").alias("t_time"))
    s = source.select("word", F.col("frequency").cast("bigint").alias("s_freq"))
    j = t.join(s, "word", "full_outer")
    updated = F.col("s_freq").isNotNull()
    return j.select(
        "word",
        F.coalesce("s_freq", "t_freq").alias("frequency"),
        updated.alias("updated"),
        F.when(updated, merge_time).otherwise(F.col("t_time")).alias("create_time"),
    )


def upsert_totals(spark: SparkSession, totals_root: str, source: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the totals table at ``totals_root`` and commit the result as its new version.

    ``initial`` seeds the table when it has no committed version yet.
    """
    current = versioned.read_latest(spark, totals_root)
    if current is None:
        current = initial if initial is not None else spark.createDataFrame([], "word string, frequency bigint, create_time timestamp")
    merged = merge_counts(current.select("word", "frequency", "create_time"), source)
    versioned.commit_version(spark, totals_root, merged)
    return versioned.read_latest(spark, totals_root)


def word_totals_upsert(spark: SparkSession, tables_dir: str, totals_root: str | None = None) -> DataFrame:
    """Seed a one-row-per-word totals table from the result table's latest rows, then merge
    fresh counts of the stored lines into it.  The result table itself is not changed."""
    root = totals_root or os.path.join(run_dir(spark, "word_totals"), "totals")
    target = latest_per_word(tables.count_sink(spark, tables_dir).select("id", "word", "frequency", "create_time"))
    return upsert_totals(spark, root, store_word_count(spark, tables_dir), initial=target)


def incremental_count(spark: SparkSession, lines: DataFrame, state_root: str) -> DataFrame:
    """One incremental run: count lines with ids above the committed high-water id, add them to the
    committed totals, and commit totals and the new high-water id together.

    The new high-water id is fixed before counting, so rows that land while
    the run is going are left for the next run, never half counted.
    """
    commit = versioned.latest_commit(spark, state_root)
    low = None if commit is None else commit["high_water"]
    scope = lines if low is None else lines.where(F.col("id") > F.lit(low))
    high = scope.agg(F.max("id")).first()[0]
    if high is None:
        current = versioned.read_latest(spark, state_root)
        return current if current is not None else spark.createDataFrame([], "word string, frequency bigint")
    fresh = word_counts(tokenize(scope.where(F.col("id") <= F.lit(high)).select("text")))
    current = versioned.read_latest(spark, state_root)
    if current is None:
        totals = fresh
    else:
        totals = (
            current.unionByName(fresh).groupBy("word").agg(F.sum("frequency").cast("bigint").alias("frequency"))
        )
    versioned.commit_version(spark, state_root, totals, {"high_water": high})
    return versioned.read_latest(spark, state_root)


def incremental_store_count(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the incremental count over the stored line table with a fresh state folder."""
    root = state_root or os.path.join(run_dir(spark, "incremental_store_count"), "state")
    return incremental_count(spark, tables.line_store(spark, tables_dir).select("id", "text"), root)
