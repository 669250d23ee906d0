"""A table kept by day, whose days can be replaced one at a time.

Rows lie in folders ``day=<date>/run=<id>``.  A commit marker names the run
that each day is read from, so replacing a day writes a new folder for it and
leaves the files of all other days as they are.  Nothing is deleted or
overwritten; readers see a write as a whole or not at all.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sinks import fs
from wordtide.sinks.versioned import COMMITS, latest_commit


def replace_days(root: str, rows: DataFrame) -> list[str]:
    """Write the days that ``rows`` (day and other columns) has, in place of what the table at ``root`` had for them.

    Days without rows stay as they are.  Returns the days written.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    rows.hint("rebalance", F.col("day")).withColumn("run", F.lit(run)).write.mode("append").partitionBy("day", "run").parquet(os.path.join(root, "days"))
    written = [os.path.basename(os.path.dirname(p)).removeprefix("day=") for p in fs.matching(spark, os.path.join(root, "days", "day=*", f"run={run}"))]
    if written:
        last = latest_commit(spark, root) or {"version": 0, "runs": {}}
        commit = {"version": last["version"] + 1, "runs": last["runs"] | dict.fromkeys(written, run)}
        fs.publish_text(spark, os.path.join(root, COMMITS, f"{commit['version']}.json"), json.dumps(commit))
    return sorted(written)


def read_days(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table's rows, with ``schema`` (which names the day too); empty before the first write."""
    runs = (latest_commit(spark, root) or {"runs": {}})["runs"]
    if not runs:
        return spark.createDataFrame([], schema)
    base = os.path.join(root, "days")
    folders = [os.path.join(base, f"day={day}", f"run={run}") for day, run in runs.items()]
    rows = spark.read.schema(f"{schema}, run string").option("basePath", base).parquet(*folders)
    return rows.select([c for c in rows.columns if c != "run"])
