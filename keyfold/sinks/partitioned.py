"""A table stored as one folder per value of a column, renewed part by part."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sinks.files import write_by_period
from keyfold.sources.versions import LOADS, Version, folder_of, publish, read_version, write_load
from keyfold.sources.workspace import list_children

# Spark's name for the folder of rows without a value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with a folder for each value of its last column, a text.

    A load writes new folders for the values it touches, and these take the place of the
    old ones all at once; every other value keeps its files."""

    path: str
    schema: T.StructType

    @property
    def column(self) -> str:
        return self.schema.names[-1]

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        return self.rows_of(spark, read_version(spark, self.path, version))

    def rows_of(self, spark: SparkSession, version: Version | None) -> DataFrame:
        """The rows of one version; with ``None`` those of plain folders that were there
        before any load."""
        reader = spark.read.schema(self.schema)
        if version is None and self._parts(spark, self.path):
            return reader.parquet(self.path).select(*self.schema.names)
        if version is None or not version.parts:
            return spark.createDataFrame([], self.schema)
        folders = [folder_of(self.path, load, part) for part, load in version.parts.items()]
        return reader.option("basePath", f"{self.path}/{LOADS}").parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> Version:
        """Replace the whole table."""
        return self._publish(rows, read_version(rows.sparkSession, self.path), {})

    def renew(
        self, rows: DataFrame, before: Version | None, values: Sequence[str | None] = (), gather: bool = True
    ) -> Version:
        """Replace the parts that ``rows`` has values of.  ``before`` is the version that
        ``rows`` was made from.  Parts of ``values`` that ``rows`` has nothing for are left
        out of the new version.  ``gather`` is that of :func:`write_by_period`."""
        emptied = {f"{self.column}={_NO_VALUE if v is None else v}" for v in values}
        kept = {part: load for part, load in before.parts.items() if part not in emptied} if before else {}
        return self._publish(rows, before, kept, gather)

    def value_of(self, part: str) -> str | None:
        """The column's value in a partition folder of this name."""
        value = part.removeprefix(f"{self.column}=")
        return None if value == _NO_VALUE else value

    def rows_by_load(self, spark: SparkSession, versions: Sequence[Version]) -> DataFrame:
        """The rows of all ``versions`` with the ``load`` that wrote them, named as the versions
        name it.  A part that several versions share is read once."""
        parts = {(load, part) for version in versions for part, load in version.parts.items()}
        schema = T.StructType([*self.schema, T.StructField("load", T.StringType())])
        if not parts:
            return spark.createDataFrame([], schema)
        folders = [folder_of(self.path, load, part) for load, part in sorted(parts)]
        reader = spark.read.schema(schema).option("basePath", f"{self.path}/{LOADS}")
        rows = reader.parquet(*folders).select(*schema.names)
        return rows.withColumn("load", F.concat(F.lit("load="), "load"))

    def _parts(self, spark: SparkSession, folder: str) -> list[str]:
        return [name for name in list_children(spark, folder) if name.startswith(f"{self.column}=")]

    def _publish(self, rows: DataFrame, before: Version | None, kept: dict[str, str], gather: bool = True) -> Version:
        spark = rows.sparkSession
        rows = rows.select(*self.schema.names)
        load = write_load(spark, self.path, lambda folder: write_by_period(rows, folder, self.column, gather))
        parts = self._parts(spark, folder_of(self.path, load))
        return publish(spark, self.path, {**kept, **dict.fromkeys(parts, load)}, before)


def values_of(rows: DataFrame, column: str) -> list[str | None]:
    """The distinct values of a partition column: one short text for each folder."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def is_one_of(column: str, values: list[str | None]) -> Column:
    """Whether ``column`` holds one of ``values``, null included.  A literal list prunes the
    folders to read in every plan, also in a stream's micro-batches."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found
