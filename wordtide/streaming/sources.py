"""Streaming sources for lines.

* :func:`table_stream` reads a Parquet table (a landing folder of files, or a
  single file) as a stream with a declared schema, so nothing is inferred
  from data and new files are picked up as they land.
* :func:`text_line_stream` reads newline-delimited text files, one row per
  line, the parallel and replayable form of a socket feed.
* :func:`socket_line_stream` reads a TCP socket for parity with netcat-style
  feeds; Spark reads it on the driver and cannot replay it, so it suits
  demos, not production.
* :func:`closing_stream` is the control stream that ends a bounded replay:
  a row far in the future that moves the watermark past every open window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Event time of a closing row: later than any real event, so every window closes.
CLOSING_TIME = "2999-12-31 00:00:00"


def table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream text files in ``folder`` as column ``text``, one row per line; only LF ends a line."""
    return spark.readStream.text(folder, lineSep="\n").withColumnRenamed("value", "text")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket as ``text``, stamped with arrival time ``ts``."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port)
    return raw.option("includeTimestamp", True).load().withColumnRenamed("value", "text").withColumnRenamed(
        "timestamp", "ts"
    )


def closing_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream of closing rows dropped into ``folder`` by :func:`write_closing_row`."""
    return spark.readStream.schema(schema).parquet(folder)


def write_closing_row(spark: SparkSession, folder: str, schema: str, values: dict) -> None:
    """Land one closing row in ``folder``; columns missing from ``values`` are NULL."""
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    row = spark.createDataFrame([tuple(values.get(n) for n in names)], schema)
    row.coalesce(1).write.mode("append").parquet(folder)


def with_weight(lines: DataFrame, weight: int = 1) -> DataFrame:
    """Add the BIGINT weight that window sums add up; closing rows carry 0."""
    return lines.withColumn("weight", F.lit(weight).cast("bigint"))
