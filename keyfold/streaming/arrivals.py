"""Loading delivered trip files as they arrive.

The landing folder is read as a file stream.  Each micro-batch is folded into a target
stored by pickup month with ``foreachBatch``: for each key the rows of the file delivered
last win (files ordered by the delivery manifest, then by name), in whatever order the
files land, and only the months the micro-batch touches are rewritten.  A Type 1 upsert
of the same rows is idempotent, so a micro-batch replayed after a failure (same batch id,
same files, recorded in the checkpoint's offset log) leaves the same table: each file
takes effect exactly once.

A month is rewritten once for each micro-batch, not for each file: all files that are there
are folded in together, so a backlog of many small files costs what one large file would.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.conform import conform_trips
from keyfold.operators.merge import without_outdated
from keyfold.plans.targets import PeriodTarget
from keyfold.schema import BATCH_SCHEMA, KEY_COLUMNS, LOAD_STAMP_COLUMN
from keyfold.sinks.files import stage
from keyfold.sources.workspace import list_children, path_exists, transient_scope

# What orders the files: when they were delivered, then their names.
DELIVERY = (T.StructField("delivered_at", T.TimestampType()), T.StructField("source_file", T.StringType()))


def arriving_files(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest first."""
    reader = spark.readStream.schema(BATCH_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def with_delivery(rows: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """``rows`` with ``delivered_at``, when the manifest says that their file was delivered;
    null for a file that it lacks."""
    if manifest is None:
        return rows.withColumn("delivered_at", F.lit(None).cast("timestamp"))
    # One short row per delivered file, sent to every task: by file name, the trips would be
    # shuffled into as few tasks as there are files.
    files = manifest.select(F.col("file_name").alias("_file"), "delivered_at")
    return rows.join(F.broadcast(files), F.col("source_file") == F.col("_file"), "left").drop("_file")


def latest_file_rows(rows: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """For each key, only the rows of the file delivered last among ``rows``' files."""
    return without_outdated(rows, rows, [v.name for v in DELIVERY], keys)


class FoldFilesIntoTarget:
    """``foreachBatch`` handler: Type 1 upsert of each micro-batch into a
    :class:`PeriodTarget`, stamped with the micro-batch's processing instant.  The target
    also stores each row's delivery."""

    def __init__(self, target: PeriodTarget, manifest: DataFrame | None = None):
        self.target = replace(target, versions=DELIVERY)
        self.manifest = manifest

    def __call__(self, micro: DataFrame, batch_id: int) -> None:
        latest = latest_file_rows(with_delivery(micro, self.manifest))
        batch = conform_trips(latest, extra=[v.name for v in DELIVERY])
        with transient_scope(micro.sparkSession):
            # The upsert reads its batch several times.
            arrived, _ = stage(batch.withColumn(LOAD_STAMP_COLUMN, F.current_timestamp()), "arrived")
            self.target.upsert(arrived)


def start_file_arrival_load(
    spark: SparkSession,
    landing: str,
    target: PeriodTarget,
    checkpoint: str,
    manifest: DataFrame | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the load.  ``available_now`` processes every file present and stops (a
    scheduled catch-up run); otherwise it polls every ``processing_time``.
    ``max_files_per_trigger`` bounds a micro-batch, at the cost of more rewrites."""
    writer = (
        arriving_files(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(FoldFilesIntoTarget(target, manifest))
        .option("checkpointLocation", checkpoint)
        .queryName("file_arrival_load")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


class WriteEpoch:
    """``foreachBatch`` handler writing each complete result under its batch id.  A batch
    repeated after a failure gets a folder of its own."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, result: DataFrame, batch_id: int) -> None:
        result.write.parquet(f"{self.out}/epoch={batch_id:012d}-{uuid.uuid4().hex[:8]}")


def start_rows_per_month_monitor(
    spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running row counts per (delivery month, file), kept in the stream's state.

    The state is one row per delivered file, so the complete result is small; each
    micro-batch writes it under its batch id, and :func:`rows_per_month` reads the
    newest complete one.  A restarted stream restores the state from ``checkpoint``
    and never counts a file twice."""
    counts = arriving_files(spark, landing).groupBy("batch_month", "source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(WriteEpoch(out))
        .option("checkpointLocation", checkpoint)
        .queryName("rows_per_month_monitor")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rows_per_month(spark: SparkSession, out: str) -> DataFrame:
    """Rows and files per delivery month from the newest complete monitor result."""
    epochs = [
        e for e in list_children(spark, out)
        if e.startswith("epoch=") and path_exists(spark, f"{out}/{e}/_SUCCESS")
    ]
    if not epochs:
        raise FileNotFoundError(f"no complete monitor result under {out}")
    latest = spark.read.parquet(f"{out}/{max(epochs)}")
    return latest.groupBy("batch_month").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files")
    )
