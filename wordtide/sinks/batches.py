"""Micro-batch writers that make a streaming sink exactly-once by batch id.

Every attempt at a micro-batch writes to a folder of its own,
``batch_id=<n>/attempt=<id>``, and commits with an empty marker file beside it
that bears the attempt's name.  A batch that Spark replays after a failure
finds the marker and writes nothing again; files of an attempt that never
committed are not read.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sinks import fs

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
MARKER = "_committed-"


def committed_folders(spark: SparkSession, root: str, batch: int | str = "*") -> list[str]:
    """Folders of the committed attempts under ``root``, one a batch."""
    found = {}
    for marker in sorted(fs.matching(spark, os.path.join(root, f"{BATCH_COL}={batch}", f"{MARKER}*"))):
        folder, name = os.path.split(marker)
        found.setdefault(folder, os.path.join(folder, f"{ATTEMPT_COL}={name.removeprefix(MARKER)}"))
    return list(found.values())


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The highest committed batch id, or None before the first."""
    ids = [int(p.split(f"{BATCH_COL}=")[-1].split("/")[0]) for p in committed_folders(spark, root)]
    return max(ids, default=None)


def write_batch(rows: DataFrame, root: str, batch_id: int, text: bool = False) -> None:
    """Write ``rows`` as batch ``batch_id``, unless that batch is committed already."""
    spark = rows.sparkSession
    if committed_folders(spark, root, batch_id):
        return
    attempt = f"a{uuid.uuid4().hex}"
    folder = os.path.join(root, f"{BATCH_COL}={batch_id}")
    target = os.path.join(folder, f"{ATTEMPT_COL}={attempt}")
    if text:
        rows.write.text(target)
    else:
        rows.write.parquet(target)
    fs.create_empty(spark, os.path.join(folder, MARKER + attempt))


def batch_writer(
    table_root: str,
    text_root: str | None = None,
    text_col: str = "line",
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch as Parquet, and optionally its text lines.

    ``transform`` runs on each batch first (for logic that needs a whole
    batch, such as ranking within closed windows).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        if text_root is None:
            write_batch(out, table_root, batch_id)
            return
        out = out.persist()
        try:
            write_batch(out, table_root, batch_id)
            write_batch(out.select(text_col), text_root, batch_id, text=True)
        finally:
            out.unpersist()

    return write


def read_updates(spark: SparkSession, root: str, batches: Sequence[int] | None = None) -> DataFrame | None:
    """Committed rows of all or the given ``batches`` with their batch id; None if there are none."""
    wanted = ["*"] if batches is None else batches
    folders = [f for b in wanted for f in committed_folders(spark, root, b)]
    if not folders:
        return None
    return spark.read.option("basePath", root).parquet(*folders).drop(ATTEMPT_COL)


def read_batches(spark: SparkSession, root: str, schema: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Committed rows of all or the given ``batches``, without the batch id; empty with ``schema`` if there are none."""
    rows = read_updates(spark, root, batches)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH_COL)


def read_text_batches(spark: SparkSession, root: str) -> DataFrame:
    """Committed text lines as column ``line``."""
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], "line string")
    return spark.read.text(folders, lineSep="\n").select(F.col("value").alias("line"))


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode output: per key, the row written by the highest batch."""
    value_cols = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    best = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in value_cols])).alias("b")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"b.{c}").alias(c) for c in value_cols])
