"""Reading lines from a relational store over JDBC.

The store is read in parallel id ranges: one small query fetches the id
bounds, then Spark splits ``[min, max]`` into ``num_partitions`` ranges, each
read by its own task and connection.  Connection settings (URL, user,
password, driver) always come from the caller.

A store may compare text case-insensitively; word counting must not, so
filters on ``text`` are kept out of the database (``pushDownPredicate``
false) and all comparisons happen in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _bounds(spark: SparkSession, url: str, relation: str, column: str, properties: dict) -> tuple:
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return row[0], row[1]


def jdbc_lines(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    id_column: str = "id",
    text_column: str = "text",
    num_partitions: int = 8,
) -> DataFrame:
    """The text column of ``table``, read once, in ``num_partitions`` parallel id ranges."""
    return jdbc_query_lines(spark, url, f"SELECT {id_column}, {text_column} FROM {table}", properties, id_column, text_column, num_partitions)


def jdbc_query_lines(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict,
    id_column: str = "id",
    text_column: str = "text",
    num_partitions: int = 8,
) -> DataFrame:
    """The text column of the rows a caller's ``query`` selects, read in parallel id ranges.

    The query runs at the store as a derived table, so its own filters are
    evaluated exactly as the caller wrote them.
    """
    relation = f"({query}) selected"
    lo, hi = _bounds(spark, url, relation, id_column, properties)
    props = {**properties, "pushDownPredicate": "false"}
    if lo is None:
        return spark.read.jdbc(url, relation, properties=props).select(text_column).limit(0)
    frame = spark.read.jdbc(
        url,
        relation,
        column=id_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
        properties=props,
    )
    return frame.select(frame[text_column.strip('"')].alias("text"))
