"""Ways to compute a costly intermediate result once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.session import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new shared folder and read them back.

    This cuts their lineage, and the files outlive lost executors.
    """
    path = f"{run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def computed(value: Column) -> Column:
    """``value``, which filters on it then read as a column.

    Otherwise Spark copies the whole expression, and all that it is made of,
    into the filter.  It does not do so for what depends on a row's position.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)
