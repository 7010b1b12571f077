"""File sinks that replace a folder safely.

Overwriting a directory in place would destroy it half-way if the write fails, or if the
plan or another reader still reads it.  A replacement is therefore written completely, in
its final format, as a new version of the table (see :mod:`keyfold.sources.versions`).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyfold.sources.versions import current_folder, replace_whole
from keyfold.sources.workspace import new_work_folder, read_note, transient_scope, write_note

# CSV text that round-trips exactly: header, nulls as \N (so null and empty text stay
# apart), wall-clock times with microseconds and no zone, instants with their offset.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Spark's readers pass over files whose names start with an underscore.
CSV_SCHEMA_FILE = "_schema.json"


def write_csv(df: DataFrame, path: str) -> None:
    """A new CSV directory with a header in every part, one part per task."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV table written by :func:`write_csv` or :func:`replace_csv`, read with the schema
    it was written with."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(current_folder(spark, path))


def stage(df: DataFrame, purpose: str = "staging", **options: str) -> tuple[DataFrame, str]:
    """Write ``df`` completely to a new Parquet folder in the shared work folder and
    return the frame read back from it, with the folder.  The returned frame no longer
    depends on ``df``'s inputs, so they may be replaced afterwards.  ``options`` are those of
    Spark's Parquet writer."""
    spark = df.sparkSession
    folder = new_work_folder(spark, purpose, transient=True)
    df.write.mode("errorifexists").options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table ``path`` with ``df``, which may read from it."""
    replace_whole(df.sparkSession, path, df.write.parquet)


def replace_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV table ``path`` with ``df``, which may read from it.  The columns'
    names and types are kept beside the data, for :func:`csv_schema`.

    ``single_file`` writes exactly one data file (one task writes it all: use it only
    where one file is required).  That task reads a staged copy, whose columns are packed
    far more tightly than shuffled rows."""

    def write(folder: str) -> None:
        with transient_scope(df.sparkSession):
            write_csv(stage(df, "single-file", compression="zstd")[0].coalesce(1) if single_file else df, folder)
        write_note(df.sparkSession, f"{folder}/{CSV_SCHEMA_FILE}", df.schema.json())

    replace_whole(df.sparkSession, path, write)


def csv_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    """The schema of a folder that :func:`replace_csv` wrote; null for any other."""
    noted = read_note(spark, f"{folder}/{CSV_SCHEMA_FILE}")
    return T.StructType.fromJson(json.loads(noted)) if noted else None


def write_by_period(df: DataFrame, path: str, column: str = "pickup_period", gather: bool = True) -> None:
    """Parquet in a new folder, laid out as one folder per value of ``column`` (null in its
    own folder), so readers of a month touch only its folder.

    Rows are rebalanced on ``column`` before the write: each task holds few months (few
    files per task), and adaptive execution splits any partition that grows too large,
    so a month, a key or a group of copies holding a third of all rows is written by
    many tasks instead of one.

    Without ``gather`` every task writes the rows it has.  Nothing is shuffled, but each task
    adds a file to every month it has rows of: use it for rows of few months."""
    rows = df.hint("rebalance", column) if gather else df
    rows.write.partitionBy(column).parquet(path)
