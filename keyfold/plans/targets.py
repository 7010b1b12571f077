"""Where a target lives: a Parquet directory, a Parquet directory stored by pickup month,
a CSV directory or a database table.  Each store reads the current state and replaces it
safely (staged, so a failed load never leaves a half-written target behind)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import key_hash
from keyfold.functions.periods import period_label
from keyfold.operators.columns import fit_columns, merge_growing
from keyfold.operators.joins import rows_with_key, rows_without_key
from keyfold.operators.merge import merge_scd1, without_outdated
from keyfold.schema import DATABASE_SCHEMA, KEY_HASH_COLUMN, TARGET_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from keyfold.sinks.files import csv_schema, read_csv, replace_csv, replace_parquet, stage
from keyfold.sinks.jdbc import create_table_if_absent, replace_contents
from keyfold.sinks.partitioned import PartitionedTable, is_one_of, values_of
from keyfold.sources.csv import check_lines, read_numbered_lines, split_checked
from keyfold.sources.jdbc import JdbcConnection, read_table, table_exists
from keyfold.sources.parquet import read_target_or_empty
from keyfold.sources.versions import current_folder, read_version
from keyfold.sources.workspace import list_children, new_work_folder

# A CSV target as the file load writes it: the trip columns and the 32-bit fingerprint.
CSV_TARGET_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField(KEY_HASH_COLUMN, T.IntegerType())])

PERIOD_COLUMN = "pickup_period"
PERIOD_FIELD = T.StructField(PERIOD_COLUMN, T.StringType())


@dataclass(frozen=True)
class ParquetTarget:
    """The whole target as Parquet files, rewritten by every load."""

    path: str
    schema: T.StructType = TARGET_SCHEMA

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        return read_target_or_empty(spark, current_folder(spark, self.path, version), self.schema)

    def replace(self, df: DataFrame) -> None:
        replace_parquet(df.select(*self.schema.fieldNames()), self.path)


@dataclass(frozen=True)
class GrowingTarget:
    """The whole target as Parquet files, with every column that a delivery ever had."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(current_folder(spark, self.path))

    def upsert(self, batch: DataFrame) -> None:
        """Type 1 upsert of a delivery as it came.  A table that is not there yet starts with
        the declared trip columns."""
        spark = batch.sparkSession
        exists = list_children(spark, current_folder(spark, self.path))
        target = self.read(spark) if exists else spark.createDataFrame([], TRIP_SCHEMA)
        touched, others = split_by_months(target, fit_columns(batch, target.schema))
        merged = merge_growing(touched, batch).unionByName(others, allowMissingColumns=True)
        replace_parquet(merged, self.path)


@dataclass(frozen=True)
class CsvTarget:
    """A CSV directory.  One that this library wrote names its columns and types itself.
    Any other is an older directory with the bare 20-column header: it is imported
    strictly, its unreadable lines set aside in ``quarantine``."""

    path: str
    single_file: bool = False
    quarantine: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        folder = current_folder(spark, self.path)
        schema = csv_schema(spark, folder)
        if schema is not None:
            return read_csv(spark, folder, schema).select(*TRIP_COLUMNS)
        if not [name for name in list_children(spark, folder) if not name.startswith(("_", "."))]:
            return spark.createDataFrame([], TRIP_SCHEMA)
        # Parse the older directory once into a staged copy; the quarantine and the
        # load both read that copy.
        checked, _ = stage(check_lines(read_numbered_lines(spark, self.path)), "csv-import")
        imported = split_checked(checked)
        imported.rejected.write.mode("errorifexists").parquet(
            self.quarantine or new_work_folder(spark, "rejected-lines")
        )
        return imported.rows.select(*TRIP_COLUMNS)

    def read_written(self, spark: SparkSession) -> DataFrame:
        """The trip columns and ``key_hash``, whichever way the directory was written."""
        return self.read(spark).withColumn(KEY_HASH_COLUMN, key_hash())

    def replace(self, df: DataFrame) -> None:
        replace_csv(df.select(*CSV_TARGET_SCHEMA.fieldNames()), self.path, self.single_file)


@dataclass(frozen=True)
class PeriodTarget:
    """The target stored by pickup month (``pickup_period=yyyy-MM`` folders).

    Matching keys share a pickup time and so a month: an upsert reads and rewrites only
    the months its batch touches, and every other month keeps its files.  The new months
    take the place of the old ones all at once, and earlier states of the table stay
    readable by their version number.

    ``versions`` are further columns to store, the first being the most important, that
    tell how new a row is.  With them an upsert leaves out batch rows whose key the target
    holds in a newer version, so batches may come in any order.  Rows stored without
    versions are older than all others."""

    path: str
    versions: tuple[T.StructField, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*TARGET_SCHEMA.fields, *self.versions, PERIOD_FIELD])

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.path, self.schema)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        return self.table.read(spark, version)

    def write_all(self, df: DataFrame) -> None:
        """Lay out a whole table by pickup month (first load or export)."""
        self.table.replace(with_period(df))

    def upsert(self, batch: DataFrame) -> None:
        """Type 1 upsert of ``batch`` (target columns) into the months it touches."""
        spark = batch.sparkSession
        batch = with_period(batch).select(*self.schema.names)
        before = read_version(spark, self.path)
        current = self.table.rows_of(spark, before)
        if before:
            current = current.where(is_one_of(PERIOD_COLUMN, values_of(batch, PERIOD_COLUMN)))
        if self.versions:
            batch = without_outdated(batch, current, [v.name for v in self.versions])
        # A batch touches few months, so its rows and those kept are written where they are.
        self.table.renew(merge_scd1(current, batch), before, gather=not before)

    def withdraw(self, delivery: DataFrame, others: DataFrame, first_version: int) -> None:
        """Take a loaded ``delivery`` back out.  Its keys get their rows in ``others`` (what
        the other deliveries left of them, target columns), or else those of the table's
        ``first_version``, from before any delivery.  Other keys stay as they are, and months
        without rows of the delivery keep their files."""
        spark = delivery.sparkSession
        months = values_of(with_period(delivery), PERIOD_COLUMN)
        if not months:
            return
        before = read_version(spark, self.path)
        touched = is_one_of(PERIOD_COLUMN, months)
        loaded = self.table.rows_of(spark, before).where(touched)
        original = self.read(spark, first_version).where(touched)
        others = with_period(others).select(*self.schema.names)
        restored = merge_scd1(rows_with_key(original, delivery), rows_with_key(others, delivery))
        self.table.renew(rows_without_key(loaded, delivery).unionByName(restored), before, months, gather=False)


def split_by_months(rows: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` of the pickup months that ``batch`` has trips of, and those of all others.

    Matching keys share a pickup time, so only the first can match, and a load of one month
    into a table of many need not shuffle the rest."""
    touched = is_one_of(PERIOD_COLUMN, values_of(with_period(batch), PERIOD_COLUMN))
    dated = with_period(rows)
    others = dated.where(~F.coalesce(touched, F.lit(False)))
    return dated.where(touched).drop(PERIOD_COLUMN), others.drop(PERIOD_COLUMN)


def with_period(df: DataFrame) -> DataFrame:
    """``df`` with ``pickup_period``, the ``yyyy-MM`` of its pickup time."""
    return df.withColumn(PERIOD_COLUMN, period_label("tpep_pickup_datetime"))


@dataclass(frozen=True)
class JdbcTarget:
    """The target as a database table (trip columns, ``key_hash``, ``CREATE_TS``).

    Only a table the catalog confirms absent counts as a first load; any other read
    error fails.  Replacing creates the typed table when absent, stages the new rows and
    swaps them in within one transaction."""

    conn: JdbcConnection
    table: str = "TAXI_TRIPDATA"
    num_partitions: int = 64
    catalog_view: str = "all_tables"
    name_column: str = "table_name"

    def exists(self, spark: SparkSession) -> bool:
        found = table_exists(spark, self.conn, [self.table], self.catalog_view, self.name_column)
        return bool(found.first()["present"])

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.exists(spark):
            return spark.createDataFrame([], DATABASE_SCHEMA)
        return read_table(spark, self.conn, self.table, DATABASE_SCHEMA, num_partitions=self.num_partitions)

    def replace(self, df: DataFrame) -> None:
        create_table_if_absent(df.sparkSession, self.conn, self.table)
        replace_contents(df.select(*DATABASE_SCHEMA.fieldNames()), self.conn, self.table)
