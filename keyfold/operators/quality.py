"""Data-quality reports over delivered batches: null key parts, repeated keys and rows,
charge/reversal pairs, rows that do not fit the declared types, and fingerprint
collisions.  All are aggregates with map-side partial combining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.conform import conform_trips, unfit_columns
from keyfold.functions.keys import key_hash, wide_key_fingerprint
from keyfold.operators.merge import duplicate_key_report
from keyfold.schema import KEY_COLUMNS, KEY_HASH_COLUMN, TRIP_COLUMNS


def null_key_parts(batches: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows with a null key part, per ``by`` value and per part (a row with two null
    parts counts under both); parts with no null row are left out."""
    per_group = batches.groupBy(by).agg(
        *[F.count_if(F.col(k).isNull()).alias(k) for k in keys]
    )
    return per_group.unpivot(by, list(keys), "key_part", "rows").where(F.col("rows") > 0)


def duplicate_key_groups(batches: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keys held by two or more rows within one ``by`` group, with row and
    distinct-row counts over the 20 trip columns."""
    return duplicate_key_report(batches, [by, *keys], TRIP_COLUMNS)


def exact_duplicates(batches: DataFrame, by: str = "batch_month", row_columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows, distinct rows and repeated copies per ``by`` group; which file a row came
    from does not count."""
    per_row = batches.groupBy(by, *row_columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_group = per_row.groupBy(by).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_group.select(
        by, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )


def reversal_pairs(
    batches: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS, amount: str = "total_amount"
) -> DataFrame:
    """Keys holding both a charge (amount > 0) and a reversal (amount < 0)."""
    per_key = batches.groupBy(by, *keys).agg(
        F.count_if(F.col(amount) > 0).alias("positive_rows"),
        F.count_if(F.col(amount) < 0).alias("negative_rows"),
    )
    return per_key.where((F.col("positive_rows") > 0) & (F.col("negative_rows") > 0))


@dataclass(frozen=True)
class Validation:
    """Rows that fit the declared types (conformed) and rows set aside."""

    valid: DataFrame
    rejected: DataFrame


def validate_rows(batch: DataFrame) -> Validation:
    """Split raw batch rows into those whose distances, rate codes and money fit
    ``decimal(10,2)`` after rounding, and the rest with ``failed_columns``."""
    checked = batch.withColumn("failed_columns", unfit_columns())
    valid = conform_trips(checked.where(F.size("failed_columns") == 0))
    rejected = checked.where(F.size("failed_columns") > 0)
    return Validation(valid, rejected)


def distinct_trip_keys(*frames: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Distinct keys over several frames; integer parts widened to bigint."""
    selected = [
        f.select(*[F.col(k).cast("bigint").alias(k) if "datetime" not in k else F.col(k) for k in keys])
        for f in frames
    ]
    union = selected[0]
    for other in selected[1:]:
        union = union.unionByName(other)
    return union.distinct()


def key_collisions(keys_frame: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """32-bit fingerprints shared by two or more distinct keys, with how many."""
    return (
        keys_frame.select(key_hash(keys).alias(KEY_HASH_COLUMN))
        .groupBy(KEY_HASH_COLUMN)
        .agg(F.count(F.lit(1)).alias("distinct_keys"))
        .where(F.col("distinct_keys") >= 2)
    )


def wide_fingerprint_check(keys_frame: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Distinct keys against distinct 256-bit fingerprints; equal when no collision."""
    # As bytes: the digits take twice the memory.
    fps = keys_frame.select(F.unhex(wide_key_fingerprint(keys)).alias("_fp"))
    return fps.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_distinct("_fp").alias("distinct_fingerprints"),
    )


# Thresholds of the anomaly profile: a trip longer than a day, a distance above this
# many miles, and a pickup more than this many days outside its delivery month.
LONG_TRIP_SECONDS = 24 * 3600
ABSURD_MILES = 500.0
STRAY_DAYS = 31


def trip_anomalies(batches: DataFrame, by: str = "batch_month") -> DataFrame:
    """Per delivery month, rows with each kind of implausible value: drop-off before
    pickup, zero duration, longer than a day, zero or absurd distance, an amount that
    does not fit the declared decimal type, and a pickup far outside the month.  Counts
    overlap: a row counts once under every kind it shows."""
    from keyfold.functions.periods import period_end, period_start

    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    seconds = F.timestamp_diff("SECOND", pickup, dropoff)
    start, end = period_start(by), period_end(by)
    return batches.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(seconds < 0).alias("dropoff_before_pickup"),
        F.count_if(seconds == 0).alias("zero_duration"),
        F.count_if(seconds > LONG_TRIP_SECONDS).alias("over_a_day"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("trip_distance") > ABSURD_MILES).alias("absurd_distance"),
        F.count_if(F.size(unfit_columns()) > 0).alias("unfit_amounts"),
        F.count_if(
            (pickup < F.date_sub(start, STRAY_DAYS)) | (pickup >= F.date_add(end, STRAY_DAYS))
        ).alias("stray_pickups"),
    )
