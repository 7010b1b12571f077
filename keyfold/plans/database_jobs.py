"""Jobs against the database target.  The caller supplies the connection settings; the
table defaults to TAXI_TRIPDATA."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.merge import with_key_hash
from keyfold.plans.common import DEFAULT_LOAD_TS, DEFAULT_PERIOD, conformed_batch, tables
from keyfold.plans.loads import LoadReport, load_period
from keyfold.plans.targets import JdbcTarget
from keyfold.schema import DATABASE_SCHEMA, LOAD_STAMP_COLUMN, TRIP_COLUMNS
from keyfold.sinks.jdbc import create_table_if_absent, replace_contents, truncate_and_load, upsert_by_key
from keyfold.sources.jdbc import JdbcConnection, read_table, table_exists

TABLE = "TAXI_TRIPDATA"


def _database_rows(df: DataFrame) -> DataFrame:
    return with_key_hash(df).select(*DATABASE_SCHEMA.fieldNames())


def scan_jdbc_job(spark: SparkSession, conn: JdbcConnection, table: str = TABLE, num_partitions: int = 64) -> DataFrame:
    """The whole database target, read in ranges of pickup time, with declared types."""
    return read_table(spark, conn, table, DATABASE_SCHEMA, num_partitions=num_partitions)


def jdbc_table_exists_job(
    spark: SparkSession, conn: JdbcConnection, names: Sequence[str] = (TABLE, "NO_SUCH_TRIPS"), **catalog
) -> DataFrame:
    """Whether each named table exists in the database catalog."""
    return table_exists(spark, conn, names, **catalog)


def jdbc_create_table_job(spark: SparkSession, conn: JdbcConnection, table: str = TABLE) -> DataFrame:
    """Create the typed target table when absent; the table's contents afterwards."""
    create_table_if_absent(spark, conn, table)
    return read_table(spark, conn, table, DATABASE_SCHEMA, partition_column=None)


def sink_jdbc_overwrite_job(spark: SparkSession, root: str, conn: JdbcConnection, table: str = TABLE) -> DataFrame:
    """Replace the database table with trip_target's rows (with key_hash), staged."""
    create_table_if_absent(spark, conn, table)
    replace_contents(_database_rows(tables(spark, root).target()), conn, table)
    return read_table(spark, conn, table, DATABASE_SCHEMA)


def sink_jdbc_truncate_job(spark: SparkSession, root: str, conn: JdbcConnection, table: str = TABLE) -> DataFrame:
    """Empty and reload the table with trip_target's rows, keeping its definition."""
    create_table_if_absent(spark, conn, table)
    truncate_and_load(_database_rows(tables(spark, root).target()), conn, table)
    return read_table(spark, conn, table, DATABASE_SCHEMA)


def load_to_jdbc_job(
    spark: SparkSession,
    root: str,
    conn: JdbcConnection,
    table: str = TABLE,
    period: str = DEFAULT_PERIOD,
    load_ts: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Monthly Type 1 load of the period into the database table; a missing month leaves
    the table as it was.  Rerunning after a stopped write needs no clean-up: the table
    is only replaced inside the final transaction."""
    store = JdbcTarget(conn, table)
    report: LoadReport = load_period(
        tables(spark, root).batches(), period, store, load_ts, stamp="all", add_key_hash=True
    )
    if report.status == "missing":
        return store.read(spark)
    return read_table(spark, conn, table, DATABASE_SCHEMA)


def jdbc_staged_upsert_job(
    spark: SparkSession,
    root: str,
    conn: JdbcConnection,
    table: str = TABLE,
    period: str = DEFAULT_PERIOD,
    load_ts: datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Upsert the period's batch in place: staged, then matching keys replaced in one
    transaction.  Untouched rows keep their CREATE_TS."""
    batch = conformed_batch(tables(spark, root), period).withColumn(
        LOAD_STAMP_COLUMN, F.lit(load_ts).cast("timestamp")
    )
    create_table_if_absent(spark, conn, table)
    upsert_by_key(_database_rows(batch.select(*TRIP_COLUMNS, LOAD_STAMP_COLUMN)), conn, table)
    return read_table(spark, conn, table, DATABASE_SCHEMA)
