"""CSV targets: a directory of part files whose first line is the header.

Two readers: a tolerant one that turns every data line into a row and every unreadable
field into null, and a strict import that keeps only lines that parse completely and
sets every other line aside, with its file and line number, in a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.csvtext import (
    all_fields_readable,
    is_skipped_line,
    parsed_fields,
    split_fields,
    trimmed_fields,
)
from keyfold.schema import TRIP_COLUMNS
from keyfold.sinks.files import stage


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``line``; splittable, so large files
    are read by many tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every file under ``path``.

    Files are read split by split, like any text read.  Each line belongs to exactly
    one split of its file, and within a split rows arrive in file order, so a line's
    number is the lines of the file's earlier splits plus its position in its split.
    The text is read once, into a staged copy that keeps each line's split: a second read
    could be split differently.  The line counts are one small row per split; their
    running sums join back to the lines.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    lines, _ = stage(lines, "csv-lines")
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = lines.join(offsets, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def parse_lines_tolerant(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """Typed trip rows from CSV lines; header and blank lines give no row, missing and
    unreadable fields give null, fields beyond the 20th are ignored."""
    data = lines.where(~is_skipped_line(F.col(line_column)))
    fields = data.select(split_fields(F.col(line_column)).alias("_fields"))
    return fields.select(*trimmed_fields(F.col("_fields"))).select(*parsed_fields())


def read_csv_target(spark: SparkSession, path: str) -> DataFrame:
    """The CSV target directory as typed trip rows, tolerating unreadable fields."""
    return parse_lines_tolerant(read_text_lines(spark, path))


@dataclass(frozen=True)
class CsvImport:
    """Result of a strict import: parsed rows and the lines set aside."""

    rows: DataFrame
    rejected: DataFrame


def check_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Data lines (header and blank lines dropped) with ``keep`` columns, the line's
    text, the 20 trip columns parsed from it and ``readable``: true when the line has
    exactly 20 fields and every non-empty field reads as its column's type."""
    data = lines.where(~is_skipped_line(F.col("line"))).withColumn(
        "_fields", split_fields(F.col("line"))
    )
    # Trim each field once and parse each trimmed field once.  The parsed row comes out
    # of a one-row generator, so a filter on ``readable`` cannot be pushed back into
    # the parsing and re-inline every parse (which makes generated code too large to
    # compile well).
    trimmed = data.select(*keep, "line", F.size("_fields").alias("_n"), *trimmed_fields(F.col("_fields")))
    parsed = trimmed.select("*", F.inline(F.array(F.struct(*parsed_fields()))))
    return parsed.select(
        *keep,
        "line",
        *TRIP_COLUMNS,
        ((F.col("_n") == len(TRIP_COLUMNS)) & all_fields_readable()).alias("readable"),
    )


def split_checked(checked: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> "CsvImport":
    """Accepted rows and rejected lines of :func:`check_lines`' output."""
    rows = checked.where(F.col("readable")).select(*keep, *TRIP_COLUMNS)
    rejected = checked.where(~F.col("readable")).select(*keep, "line")
    return CsvImport(rows, rejected)


def import_lines_strict(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> CsvImport:
    """Split numbered CSV lines into typed rows and rejected lines.

    A data line is accepted when it has exactly 20 fields and every non-empty field
    reads as its column's type.  ``rows`` holds ``keep`` columns then the 20 trip
    columns; ``rejected`` holds ``keep`` columns and the line's text.
    """
    return split_checked(check_lines(lines, keep), keep)


def import_csv_target(spark: SparkSession, path: str) -> CsvImport:
    """Strict import of a CSV target directory (see :func:`import_lines_strict`)."""
    return import_lines_strict(read_numbered_lines(spark, path))
