"""What a Type 1 load changes, computed before (or instead of) running it.

Each key of target and batch falls in one class: ``insert`` (batch only), ``retain``
(target only), ``unchanged`` (the bag of its batch rows equals the bag of its target
rows) or ``update``.  Bags are compared through copy counts per distinct row, so the
work is two map-side-combined aggregates and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.history import monthly_copies, months_of
from keyfold.operators.joins import rows_with_key
from keyfold.schema import KEY_COLUMNS, TRIP_COLUMNS


def classify_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    row_columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """One row per distinct key: key parts, ``change``, ``target_rows``, ``batch_rows``."""
    tagged = target.select(*row_columns, F.lit(1).alias("_t"), F.lit(0).alias("_b")).unionByName(
        batch.select(*row_columns, F.lit(0).alias("_t"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*row_columns).agg(F.sum("_t").alias("_tc"), F.sum("_b").alias("_bc"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_tc").alias("target_rows"),
        F.sum("_bc").alias("batch_rows"),
        F.max(F.when(F.col("_tc") != F.col("_bc"), 1).otherwise(0)).alias("_differs"),
    )
    change = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(F.col("batch_rows") == 0, "retain")
        .when(F.col("_differs") == 0, "unchanged")
        .otherwise("update")
    )
    return per_key.select(
        *keys,
        change.alias("change"),
        F.col("target_rows").cast("bigint").alias("target_rows"),
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
    )


def change_summary(classified: DataFrame) -> DataFrame:
    """Keys and rows per change class, from :func:`classify_changes`."""
    return classified.groupBy("change").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("target_rows").cast("bigint").alias("target_rows"),
        F.sum("batch_rows").cast("bigint").alias("batch_rows"),
    )


def snapshot_diff(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    row_columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Rows a Type 1 load adds to and removes from the target, as a bag difference.

    After the load = batch + target rows of unmatched keys, so after - before = batch -
    target rows of matched keys.  Unmatched target rows never enter the aggregate.
    One row per distinct row whose copy count changes: its columns, ``change``
    (``added``/``removed``) and ``copies``."""
    replaced = rows_with_key(target, batch, keys)
    signed = batch.select(*row_columns, F.lit(1).alias("_d")).unionByName(
        replaced.select(*row_columns, F.lit(-1).alias("_d"))
    )
    net = signed.groupBy(*row_columns).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *row_columns,
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
    )


def change_summary_by_month(
    target: DataFrame,
    batches: DataFrame,
    by: str = "batch_month",
    keys: Sequence[str] = KEY_COLUMNS,
    row_columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """:func:`change_summary` of every delivery month against the same target, at once.

    The target is never copied per month.  Rows are reduced to their copies in the target and
    in every month, and keys to their totals; a key's class for each month follows from
    these."""
    months = months_of(batches, by)
    copies = [F.get("_copies", F.lit(i)) for i in range(len(months) + 1)]
    per_key = monthly_copies(target, batches, months, by, row_columns).groupBy(*keys).agg(
        *[F.sum(n).alias(f"_rows_{i}") for i, n in enumerate(copies)],
        *[F.max(n != copies[0]).alias(f"_differs_{i}") for i, n in enumerate(copies)],
    )
    of_month = [
        F.struct(
            F.lit(m).cast("string").alias(by),
            F.col("_rows_0").alias("target_rows"),
            F.col(f"_rows_{i}").alias("batch_rows"),
            F.col(f"_differs_{i}").alias("differs"),
        )
        for i, m in enumerate(months, 1)
    ]
    change = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(F.col("batch_rows") == 0, "retain")
        .when(F.col("differs"), "update")
        .otherwise("unchanged")
    )
    # The type matters only when there are no months.
    classes = F.array(*of_month).cast(f"array<struct<`{by}`:string,target_rows:bigint,batch_rows:bigint,differs:boolean>>")
    classified = per_key.select(F.inline(classes)).where("target_rows + batch_rows > 0")
    return classified.groupBy(by, change.alias("change")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("target_rows").cast("bigint").alias("target_rows"),
        F.sum("batch_rows").cast("bigint").alias("batch_rows"),
    )
