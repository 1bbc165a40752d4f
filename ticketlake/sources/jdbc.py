"""Merge a micro-batch into a ticket table of an external relational database.

The batch is bulk-written to a staging table from the executors with Spark's
JDBC writer, then one ``INSERT ... ON CONFLICT`` statement merges it into the
target and drops the staging table inside one transaction on the driver's
connection.  Empty batches are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_statement(table: str, staging: str, columns: list[str], key: str) -> str:
    """PostgreSQL merge of ``staging`` into ``table``: every column overwritten, NULLs included."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c != key)
    return (
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({key}) DO UPDATE SET {updates}"
    )


def jdbc_upsert(df: DataFrame, url: str, table: str, key: str, properties: dict | None = None,
                staging: str | None = None, num_partitions: int = 8) -> int:
    """Stage ``df`` and merge it into ``table``; returns the number of staged rows."""
    props = dict(properties or {})
    if df.isEmpty():
        return 0
    staging = staging or f"{table}_staging"
    n = df.count()
    df.repartition(num_partitions).write.mode("overwrite").jdbc(url, staging, properties=props)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, df.columns, key))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return n
