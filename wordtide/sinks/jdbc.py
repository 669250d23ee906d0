"""Writing per-word counts to a relational result table over JDBC.

* :func:`append_counts` inserts ``(word, frequency, create_time)`` rows; the
  database assigns ids, and rows are never updated, so a rerun appends again.
* :func:`append_counts_batched` is the same insert sent in small JDBC batches,
  for streams whose micro-batches fire on a short trigger.
* :func:`staged_insert` writes a batch to a staging table and then runs the
  caller's ``INSERT ... SELECT`` together with a record of the batch id in
  one transaction, so a replayed batch inserts nothing.

Each executor task opens its own connection; connection settings come from
the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counts import count_records

DEFAULT_BATCH_ROWS = 10


def stamped(counts: DataFrame) -> DataFrame:
    """Typed count records with the write time as ``create_time``.

    The cast to INT fails the job, before anything is written, if a count
    exceeds the 32-bit range of the result table.
    """
    return count_records(counts).withColumn("create_time", F.current_timestamp())


def append_counts(counts: DataFrame, url: str, table: str, properties: dict) -> DataFrame:
    """Append stamped counts to ``table``; returns the rows written."""
    rows = stamped(counts)
    rows.write.jdbc(url, table, mode="append", properties=properties)
    return rows


def append_counts_batched(
    counts: DataFrame, url: str, table: str, properties: dict, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Append stamped counts, sending ``batch_rows`` rows per JDBC round trip."""
    rows = stamped(counts)
    rows.write.jdbc(url, table, mode="append", properties={**properties, "batchsize": str(batch_rows)})
    return rows


def _connection(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def staged_insert(
    spark: SparkSession,
    counts: DataFrame,
    url: str,
    properties: dict,
    staging_table: str,
    insert_sql: str,
    batches_table: str,
    batch_id: str,
) -> bool:
    """Write ``counts`` to ``staging_table`` (replacing it), then move them with ``insert_sql``.

    ``insert_sql`` selects ``word`` and ``frequency`` from the staging table.
    The insert and the row recording ``batch_id`` in ``batches_table`` commit
    together; if the batch id is already recorded, nothing is inserted.
    Returns True when the batch was applied.
    """
    count_records(counts).write.jdbc(
        url, staging_table, mode="overwrite", properties={**properties, "truncate": "true"}
    )
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT COUNT(*) FROM {batches_table} WHERE batch_id = ?")
        check.setString(1, batch_id)
        seen = check.executeQuery()
        seen.next()
        if seen.getLong(1) > 0:
            conn.rollback()
            return False
        conn.createStatement().executeUpdate(insert_sql)
        record = conn.prepareStatement(f"INSERT INTO {batches_table} (batch_id) VALUES (?)")
        record.setString(1, batch_id)
        record.executeUpdate()
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
