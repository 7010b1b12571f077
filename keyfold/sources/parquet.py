"""Parquet sources: delivered batches, one period's batch, and the target directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.schema import TARGET_SCHEMA


def is_missing_path(error: AnalysisException) -> bool:
    """True only for Spark's 'path does not exist' error."""
    condition = getattr(error, "getCondition", None) or error.getErrorClass
    return condition() == "PATH_NOT_FOUND"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def period_rows(batches: DataFrame, period: str, month_column: str = "batch_month") -> DataFrame:
    """Rows of one delivery period from a table of all deliveries, from every file
    delivered for it.  The equality filter reaches the Parquet scan, and on a layout
    partitioned by the month column it prunes whole folders."""
    return batches.where(F.col(month_column) == F.lit(period))


def has_rows(df: DataFrame) -> bool:
    """Whether the frame holds at least one row; stops at the first one found."""
    return len(df.limit(1).take(1)) > 0


def read_period(
    batches: DataFrame, period: str, month_column: str = "batch_month"
) -> DataFrame | None:
    """The batch of ``period``, or ``None`` when nothing was delivered for it."""
    rows = period_rows(batches, period, month_column)
    return rows if has_rows(rows) else None


def read_period_path(spark: SparkSession, template: str, period: str) -> DataFrame | None:
    """The batch file(s) of ``period`` found by a path template such as
    ``.../tripdata_{period}.parquet``; ``None`` only when the path does not exist.
    Every other read error propagates."""
    try:
        return spark.read.parquet(template.format(period=period))
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def read_target_or_empty(
    spark: SparkSession, path: str, schema: T.StructType = TARGET_SCHEMA
) -> DataFrame:
    """All part files of a target directory with the declared schema, or an empty
    frame of that schema when the directory does not exist yet (a first load).  Any
    other read error propagates."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
