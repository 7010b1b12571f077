"""Named tables of a trip-load folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TripTables:
    """The tables a load works on, each one Parquet dataset under ``root``.

    ``trip_batch``: raw rows of every delivered monthly file (``batch_month``,
    ``source_file`` say which); ``trip_target``: the current-state table;
    ``target_csv_lines``: lines of an older CSV target; ``batch_files``: the delivery
    manifest; ``zones``: the zone lookup.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def batches(self) -> DataFrame:
        return self.read("trip_batch")

    def target(self) -> DataFrame:
        return self.read("trip_target")

    def csv_lines(self) -> DataFrame:
        return self.read("target_csv_lines")

    def manifest(self) -> DataFrame:
        return self.read("batch_files")

    def zones(self) -> DataFrame:
        return self.read("zones")
