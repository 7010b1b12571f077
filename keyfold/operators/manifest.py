"""Checks on the delivery manifest: months that never arrived or arrived more than once,
and files whose rows exactly repeat an earlier delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.schema import TRIP_COLUMNS
from keyfold.sinks.files import stage


def manifest_gaps(manifest: DataFrame, first_period: str, last_period: str) -> DataFrame:
    """One row per expected month from ``first_period`` to ``last_period`` (``yyyy-MM``,
    inclusive): files delivered for it (0 when none), first and last delivery instant."""
    spark = manifest.sparkSession
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(f"{first_period}-01")),
                F.to_date(F.lit(f"{last_period}-01")),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_d")
    ).select(F.date_format("_d", "yyyy-MM").alias("batch_month"))
    stats = manifest.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return months.join(stats, "batch_month", "left").select(
        "batch_month",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        "first_delivered_at",
        "last_delivered_at",
    )


def redelivered_files(
    batches: DataFrame, manifest: DataFrame, row_columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Per manifest file: its row count and ``same_as``, the earliest-delivered other file
    of the same month, delivered before it, whose rows are an equal bag; else null.

    Equal bags have equal row counts and equal sums of row hashes (copies counted), so
    one aggregate per file groups the files that may be equal.  Each file of a group is
    then compared with the group's earliest, by the copy counts of every distinct row.
    Files that differ in spite of equal hashes form a group of their own and are compared
    again, so a hash coincidence can neither pair two files nor hide a redelivery.
    """
    per_file = batches.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.xxhash64(*row_columns).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(*row_columns).cast("decimal(38,0)")).alias("_h2"),
    )
    files = manifest.select("file_name", "batch_month", "delivered_at").join(
        per_file, F.col("file_name") == F.col("source_file"), "left"
    ).select(
        "file_name",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.struct("batch_month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_rows", "_h1", "_h2")]).alias("_group"),
        F.struct("delivered_at", "file_name").alias("_place"),
    )
    # One row per delivered file, used by every step below: computed once and written
    # to the shared work folder instead of rescanning the batches per step.
    files, _ = stage(files, "file-fingerprints")
    open_files = files.where("_group.batch_month IS NOT NULL AND _place.delivered_at IS NOT NULL")
    same = None
    while True:
        first = open_files.groupBy("_group").agg(F.min("_place").alias("_first"))
        pairs = open_files.join(first, "_group").where("_place > _first").select(
            F.col("file_name").alias("_a"), F.col("_first.file_name").alias("_b")
        )
        pairs, _ = stage(pairs, "possible-redeliveries")
        differing, _ = stage(_differing_files(batches, pairs, row_columns), "differing-files")
        equal = pairs.join(differing, "_a", "left_anti")
        same = equal if same is None else same.union(equal)
        if differing.isEmpty():
            break
        open_files = open_files.join(differing, F.col("file_name") == F.col("_a"), "left_semi")
    return files.join(same, F.col("file_name") == F.col("_a"), "left").select(
        "file_name", "rows", F.col("_b").alias("same_as")
    )


def _differing_files(batches: DataFrame, pairs: DataFrame, row_columns: Sequence[str]) -> DataFrame:
    """The files ``_a`` of ``pairs`` whose rows are not the same bag as those of ``_b``."""
    names = pairs.select(F.explode(F.array("_a", "_b")).alias("_f")).distinct()
    bags = (
        batches.join(names, F.col("source_file") == F.col("_f"), "left_semi")
        .groupBy("source_file", *row_columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    own = bags.join(pairs, F.col("source_file") == F.col("_a")).select("_a", *row_columns, "_copies")
    other = bags.join(pairs, F.col("source_file") == F.col("_b")).select(
        "_a", *row_columns, (-F.col("_copies")).alias("_copies")
    )
    left_over = own.unionByName(other).groupBy("_a", *row_columns).agg(F.sum("_copies").alias("_net"))
    return left_over.where("_net <> 0").select("_a").distinct()
