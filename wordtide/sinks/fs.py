"""Small file-system steps through Hadoop's FileSystem API.

Commit markers and listings go through the same file system Spark writes to
(local disk in tests, HDFS or an object store on a cluster), so a job's
bookkeeping lives next to its data and needs no extra service.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``."""
    p, fs = _fs(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(p) or []]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; its name is all it says, so it is never half written."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make ``text`` appear at ``path`` as a whole; an error if something is there already."""
    draft, fs = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target, _ = _fs(spark, path)
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"another run wrote {path} first")


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents if missing."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)
