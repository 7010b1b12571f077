"""Load-monitoring profiles of delivered batches: rows per delivery and pickup month,
late and stray trips, overlap with the target, approximate distinct keys and fare
quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.keys import null_safe_equal, tagged_key_text
from keyfold.functions.periods import period_end, period_label, period_start
from keyfold.operators.joins import distinct_keys
from keyfold.schema import KEY_COLUMNS

PICKUP = "tpep_pickup_datetime"


def rows_per_period(batches: DataFrame, by: str = "batch_month") -> DataFrame:
    """Rows per (delivery month, pickup month); a null pickup is its own group."""
    return batches.groupBy(by, period_label(PICKUP).alias("pickup_period")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def late_trips(batches: DataFrame, by: str = "batch_month") -> DataFrame:
    """Per delivery month: all rows, rows picked up before the month, rows picked up
    at or after the next month's start.  Null pickups count in neither."""
    start, end = period_start(by), period_end(by)
    return batches.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(PICKUP) < start).alias("early_rows"),
        F.count_if(F.col(PICKUP) >= end).alias("after_rows"),
    )


def target_overlap(
    batches: DataFrame, target: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Per delivery month: rows, rows whose key the target holds, new rows, distinct keys.

    Both sides are reduced to one row per key before the join (copies and hot keys
    collapse in map-side aggregates), so the join is one-to-one."""
    per_key = batches.groupBy(by, *keys).agg(F.count(F.lit(1)).alias("_rows"))
    known = distinct_keys(target, keys).withColumn("_hit", F.lit(True))
    marked = per_key.join(known, null_safe_equal(keys, [f"_k_{k}" for k in keys]), "left")
    stats = marked.groupBy(by).agg(
        F.sum("_rows").alias("batch_rows"),
        F.sum(F.when(F.col("_hit"), F.col("_rows")).otherwise(0)).alias("matched_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    return stats.select(
        by,
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.col("matched_rows").cast("bigint").alias("matched_rows"),
        (F.col("batch_rows") - F.col("matched_rows")).cast("bigint").alias("new_rows"),
        "distinct_keys",
    )


def approx_distinct_keys(
    batches: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per group (relative error ``rsd``).
    Each key is sketched through its injective tagged text, so null parts count."""
    return batches.groupBy(by).agg(
        F.approx_count_distinct(tagged_key_text(keys), rsd).alias("approx_keys")
    )


def amount_quantiles(
    batches: DataFrame, by: str = "batch_month", amount: str = "total_amount", accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 99th percentile of an amount per group (nulls ignored);
    rank error at most 1/``accuracy`` of the group's rows."""
    q = F.percentile_approx(F.col(amount), [0.5, 0.99], accuracy)
    return (
        batches.where(F.col(amount).isNotNull())
        .groupBy(by)
        .agg(q.alias("_q"))
        .select(by, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def column_profile(batches: DataFrame, columns: Sequence[str], by: str = "batch_month") -> DataFrame:
    """Per ``by`` value and column: rows, nulls, exact number of distinct values, the range
    of numbers and of times, and whether the column ``appeared`` (it has values now but had
    none in the delivery before) or ``vanished``.  NaN counts as null.

    All columns are counted in one pass: each row gives one (column, value) entry per
    column, and equal entries are combined before the shuffle."""
    types = {c: batches.schema[c].dataType for c in columns}
    kinds = {"whole": "bigint", "number": "double", "time": "timestamp_ntz", "text": "string"}

    def kind(column: str) -> str:
        if isinstance(types[column], T.IntegralType):
            return "whole"
        if isinstance(types[column], T.NumericType):
            return "number"
        return "time" if isinstance(types[column], T.TimestampNTZType) else "text"

    def entry(column: str) -> Column:
        value = F.col(column)
        if kind(column) == "number":
            value = F.when(~F.isnan(column), value.cast("double") + F.lit(0.0))  # -0 becomes 0
        values = [(value if k == kind(column) else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()]
        return F.struct(F.lit(column).alias("column_name"), *values)

    entries = batches.select(by, F.inline(F.array(*[entry(c) for c in columns])))
    counted = entries.groupBy(by, "column_name", *kinds).agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(*[F.col(k).cast("string") for k in kinds]).isNotNull()
    number = F.coalesce(F.col("whole").cast("double"), "number")
    profile = counted.groupBy(by, "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count_if(filled).alias("distinct_values"),
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    before = F.lag(F.col("distinct_values") > 0).over(Window.partitionBy("column_name").orderBy(by))
    now = F.col("distinct_values") > 0
    return profile.withColumn("change", F.when(now & ~before, "appeared").when(~now & before, "vanished"))
