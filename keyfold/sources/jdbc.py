"""Database sources over Spark's JDBC data source.

Connection settings (URL, user, password, driver class) always come from the caller;
nothing is built in.  Reads are split into ranges of a numeric or time column so that
many tasks fetch at once, and typed with the declared schema (wall-clock columns as
``timestamp_ntz``, whole numbers as ``bigint``) through ``customSchema``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.schema import DATABASE_SCHEMA


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect.  ``extra`` holds any further JDBC options.  The
    password and extra options never appear in the printed form."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def quoted(name: str) -> str:
    """A column or table name quoted as Spark's JDBC writer quotes it."""
    return '"' + name.replace('"', '""') + '"'


def custom_schema(schema: T.StructType) -> str:
    """``customSchema`` text that types every column of ``schema`` on read (Spark DDL,
    so names take backticks)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _reader(spark: SparkSession, conn: JdbcConnection, fetchsize: int):
    return spark.read.format("jdbc").options(**conn.options()).option("fetchsize", str(fetchsize))


def column_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple:
    """Smallest and largest value of ``column``: one row computed by the database."""
    row = (
        _reader(spark, conn, 1)
        .option("query", f"SELECT MIN({quoted(column)}) AS lo, MAX({quoted(column)}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row["lo"], row["hi"]


def read_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    schema: T.StructType = DATABASE_SCHEMA,
    partition_column: str | None = "tpep_pickup_datetime",
    num_partitions: int = 64,
    bounds: tuple | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """The whole table, read in ``num_partitions`` ranges of ``partition_column``.

    Rows outside the bounds still arrive (the first and last ranges are open), so the
    bounds only shape the split.  Without a partition column one task reads it all."""
    reader = (
        _reader(spark, conn, fetchsize)
        .option("dbtable", table)
        .option("customSchema", custom_schema(schema))
    )
    if partition_column is not None:
        lo, hi = bounds or column_bounds(spark, conn, table, partition_column)
        if lo is not None and hi is not None and lo != hi:
            reader = (
                # Spark resolves the plain column name and quotes it for the database.
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def table_exists(
    spark: SparkSession,
    conn: JdbcConnection,
    names: Sequence[str],
    catalog_view: str = "all_tables",
    name_column: str = "table_name",
) -> DataFrame:
    """``(table_name, present)`` for each name, from the database catalog.

    Names compare as the catalog stores them: unquoted names in upper case.  The
    default catalog view is Oracle's; pass ``INFORMATION_SCHEMA.TABLES`` /
    ``TABLE_NAME`` or ``SYS.SYSTABLES`` / ``TABLENAME`` for other databases."""
    wanted = [n.upper() for n in names]
    listed = ", ".join("'" + n.replace("'", "''") + "'" for n in wanted)
    found = (
        _reader(spark, conn, 1000)
        .option("query", f"SELECT {name_column} AS name FROM {catalog_view} WHERE {name_column} IN ({listed})")
        .load()
        .select(F.upper(F.col("name")).alias("_found"))
        .distinct()
    )
    asked = spark.createDataFrame([(n,) for n in wanted], "table_name string")
    return asked.join(found, F.col("table_name") == F.col("_found"), "left").select(
        "table_name", F.col("_found").isNotNull().alias("present")
    )
