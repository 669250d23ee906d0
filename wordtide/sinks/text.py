"""Text-line sinks: one line per record, as plain text files.

Counts render as ``(word,frequency)``; with a prefix, such as the windowed
count's ``word count print>``, the prefix comes first with nothing between.
The batch writer replaces its output folder; the stream writer uses Spark's
text file sink, whose commit log makes it exactly-once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_PREFIX = "word count print>"


def pair_line(first: str = "word", second: str = "frequency", prefix: str = "") -> Column:
    """``prefix(first,second)`` as a string column."""
    return F.concat(F.lit(prefix + "("), F.col(first), F.lit(","), F.col(second).cast("string"), F.lit(")"))


def write_lines(rows: DataFrame, path: str, line: Column | None = None) -> None:
    """Write one text line per row to a new folder ``path``; default line ``(word,frequency)``."""
    rows.select((line if line is not None else pair_line()).alias("value")).write.text(path)


def stream_lines(rows: DataFrame, path: str, checkpoint: str, line: Column | None = None):
    """Start a streaming query writing one text line per row to ``path``."""
    out = rows.select((line if line is not None else pair_line()).alias("value"))
    return out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint).start()
