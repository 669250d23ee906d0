"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs that write (stream checkpoints, sink folders, persisted totals) work
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private temporary folder, so tests
run anywhere while a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a private folder only for local masters."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = shared_dir(spark)
    folder = os.path.join(base, "wordtide", f"{job}-{uuid.uuid4().hex[:12]}")
    # Elsewhere Spark's writers make the folder, in the store that its path belongs to.
    if spark.sparkContext.master.startswith("local") and ("://" not in folder or folder.startswith("file:")):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder
