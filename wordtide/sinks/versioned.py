"""A table kept as numbered versions with commit markers.

Each write goes to a new folder of its own; the version becomes visible only
when its marker (a small JSON file naming that folder, with the version's
metadata) is written, after the data.  A run that fails before the marker
leaves nothing visible, and the next run writes the version again to a new
folder; nothing is ever deleted or overwritten.  Readers take the highest
committed version, so replacing a table never reads and overwrites the same
files.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wordtide.sinks import fs

COMMITS = "_commits"


def _version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:08d}-{uuid.uuid4().hex[:12]}")


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """Metadata of the highest committed version, or None before the first commit."""
    names = [n for n in fs.list_names(spark, os.path.join(root, COMMITS)) if n.endswith(".json")]
    if not names:
        return None
    last = max(names, key=lambda n: int(n.split(".")[0]))
    return json.loads(fs.read_text(spark, os.path.join(root, COMMITS, last)))


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The data of the highest committed version, or None before the first commit."""
    commit = latest_commit(spark, root)
    if commit is None:
        return None
    return spark.read.parquet(os.path.join(root, commit["folder"]))


def commit_version(spark: SparkSession, root: str, data: DataFrame, meta: dict | None = None) -> dict:
    """Write ``data`` as the next version of the table at ``root`` and commit it with ``meta``."""
    previous = latest_commit(spark, root)
    version = 1 if previous is None else previous["version"] + 1
    folder = _version_path(root, version)
    data.write.parquet(folder)
    commit = {**(meta or {}), "version": version, "folder": os.path.basename(folder)}
    fs.publish_text(spark, os.path.join(root, COMMITS, f"{version}.json"), json.dumps(commit))
    return commit
