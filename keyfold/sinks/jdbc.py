"""Database sinks over Spark's JDBC data source, staged so readers never see a partial
table.

New rows are first written in parallel to a staging table of this run.  The target is
then changed in one database transaction (delete and insert, or delete matching keys
and insert), so it holds either the old or the new contents, and a load that stopped
during its write is simply run again: the target still holds its previous state.  The
transaction runs over one JDBC connection opened on the Spark driver, so the database's
JDBC driver must be on the driver's class path as well as the executors'.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyfold.schema import DATABASE_COLUMN_TYPES, DATABASE_SCHEMA, KEY_COLUMNS
from keyfold.sources.jdbc import JdbcConnection, quoted

# Spark types for the declared database columns, for ``createTableColumnTypes`` (the
# dialect maps DECIMAL(10,0) to NUMBER(10) on Oracle).
CREATE_COLUMN_TYPES = {
    name: (
        "DECIMAL(10,0)" if kind == "NUMBER(10)"
        else "DECIMAL(10,2)" if kind == "NUMBER(10,2)"
        else "VARCHAR(256)" if kind == "VARCHAR2(256)"
        else kind
    )
    for name, kind in DATABASE_COLUMN_TYPES.items()
}


def create_column_types_option() -> str:
    """The ``createTableColumnTypes`` option: Spark DDL, so names take backticks."""
    return ", ".join(f"`{c}` {t}" for c, t in CREATE_COLUMN_TYPES.items())


def _writer(df: DataFrame, conn: JdbcConnection, table: str, batchsize: int):
    return (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
    )


def create_table_if_absent(spark: SparkSession, conn: JdbcConnection, table: str) -> None:
    """Create the typed trip table when the database has none of that name, then
    commit.  An existing table is left as it is (``ignore`` mode)."""
    empty = spark.createDataFrame([], DATABASE_SCHEMA)
    types = create_column_types_option()
    _writer(empty, conn, table, 1000).option("createTableColumnTypes", types).mode("ignore").save()


def truncate_and_load(df: DataFrame, conn: JdbcConnection, table: str, batchsize: int = 10_000) -> None:
    """Empty the table and insert ``df``, keeping the table's declared definition.
    Not atomic: readers may see the table empty while it loads; prefer
    :func:`replace_contents`."""
    _writer(df, conn, table, batchsize).option("truncate", "true").mode("overwrite").save()


def run_in_transaction(spark: SparkSession, conn: JdbcConnection, statements: Sequence[str]) -> None:
    """Run SQL statements on one connection and commit them together, or roll back."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        value = getattr(conn, key)
        if value is not None:
            props.setProperty(key, value)
    for key, value in conn.extra.items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            stmt = connection.createStatement()
            try:
                stmt.execute(statement)
            finally:
                stmt.close()
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def stage_rows(df: DataFrame, conn: JdbcConnection, table: str, batchsize: int = 10_000) -> str:
    """Write ``df`` in parallel to a new staging table named after ``table``."""
    staging = f"{table}_STG_{uuid.uuid4().hex[:8].upper()}"
    _writer(df, conn, staging, batchsize).mode("errorifexists").save()
    return staging


def replace_contents(df: DataFrame, conn: JdbcConnection, table: str, batchsize: int = 10_000) -> None:
    """Replace every row of ``table`` with ``df``: staged, then delete and insert in one
    transaction.  The table keeps its declared definition; the staging table made by
    this call is dropped."""
    spark = df.sparkSession
    staging = stage_rows(df, conn, table, batchsize)
    try:
        run_in_transaction(spark, conn, replace_statements(table, staging, df.columns))
    finally:
        run_in_transaction(spark, conn, [f"DROP TABLE {staging}"])


def replace_statements(table: str, staging: str, columns: Sequence[str]) -> list[str]:
    """SQL of one transaction that swaps a staging table's rows in for a table's rows."""
    names = ", ".join(quoted(c) for c in columns)
    return [f"DELETE FROM {table}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"]


def upsert_statements(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """SQL of one transaction that deletes the table's rows whose key (null matching
    null) the staging table holds, then inserts the staging rows."""
    match = " AND ".join(
        f"(t.{quoted(k)} = s.{quoted(k)} OR (t.{quoted(k)} IS NULL AND s.{quoted(k)} IS NULL))" for k in keys
    )
    names = ", ".join(quoted(c) for c in columns)
    return [
        f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
        f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}",
    ]


def upsert_by_key(
    batch: DataFrame,
    conn: JdbcConnection,
    table: str,
    keys: Sequence[str] = KEY_COLUMNS,
    batchsize: int = 10_000,
) -> None:
    """Type 1 upsert in place: stage the batch, then in one transaction delete the
    table's rows whose key (null matching null) the batch holds and insert the batch.
    Rows of other keys are not rewritten."""
    spark = batch.sparkSession
    staging = stage_rows(batch, conn, table, batchsize)
    try:
        run_in_transaction(spark, conn, upsert_statements(table, staging, batch.columns, keys))
    finally:
        run_in_transaction(spark, conn, [f"DROP TABLE {staging}"])
