"""Every version of each trip over a series of deliveries.

A load by key overwrites: only the latest delivery of a trip is left.  The history keeps
what each load replaced, with the months in which it was valid.  A trip's state is the bag
of its rows; a delivery starts a new version only if that bag differs from the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.joins import repeat_rows
from keyfold.schema import KEY_COLUMNS, TRIP_COLUMNS


def monthly_copies(
    target: DataFrame, batches: DataFrame, months: Sequence[str | None], by: str, row_columns: Sequence[str]
) -> DataFrame:
    """Each distinct row of both inputs once, with ``_copies``: how many copies ``target`` holds
    and then how many each of ``months`` brought.

    Copies are counted before the one shuffle that this takes."""
    rows = target.select(*row_columns, F.lit(None).cast("string").alias("_month"), F.lit(False).alias("_came")).unionByName(
        batches.select(*row_columns, F.col(by).alias("_month"), F.lit(True).alias("_came"))
    )
    counts = [F.count_if(~F.col("_came")), *[F.count_if(F.col("_came") & F.col("_month").eqNullSafe(m)) for m in months]]
    names = [f"_copies_{i}" for i in range(len(counts))]
    counted = rows.groupBy(*row_columns).agg(*[n.alias(name) for n, name in zip(counts, names)])
    return counted.select(*row_columns, F.array(*names).alias("_copies"))


def months_of(batches: DataFrame, by: str) -> list[str | None]:
    """The delivery months in order, one short text each."""
    return [row[0] for row in sorted(batches.select(by).distinct().collect(), key=lambda row: row[0] or "")]


def trip_history(
    target: DataFrame,
    batches: DataFrame,
    by: str = "batch_month",
    keys: Sequence[str] = KEY_COLUMNS,
    row_columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """The rows of every version of every key, with ``version`` (1, 2, ... per key),
    ``valid_from`` (the month that started it, null for ``target``) and ``valid_to`` (the
    month that ended it, null for the current one).  Both inputs carry ``row_columns`` in
    the same types; repeated rows are kept.

    Each distinct row is held once, with its number of copies in every month.  The months
    that start a version of a key follow from the different counts that its rows have, so
    bags are compared exactly, and a key's rows are never gathered."""
    months = months_of(batches, by)
    distinct = monthly_copies(target, batches, months, by, row_columns)
    # As one value, a key with null parts can be grouped and joined in the same partitions.
    key = F.struct(*keys)
    counts = distinct.groupBy(key.alias("_key")).agg(F.collect_set("_copies").alias("_counts"))
    held = counts.withColumn(
        "_held", F.filter(F.sequence(F.lit(0), F.lit(len(months))), lambda i: F.exists("_counts", lambda n: F.get(n, i) > 0))
    )

    def changed(month: Column, i: Column) -> Column:
        before = F.get("_held", i - 1)
        return (i == 0) | F.exists("_counts", lambda n: F.get(n, month) != F.get(n, before))

    starts = held.select("_key", F.filter("_held", changed).alias("_starts"))
    versions = distinct.join(starts, key == F.col("_key")).select(
        *row_columns, "_copies", "_starts", F.posexplode("_starts").alias("_i", "_from")
    )
    current = versions.withColumn("_n", F.get("_copies", F.col("_from"))).where("_n > 0")
    labels = F.array(F.lit(None).cast("string"), *[F.lit(m) for m in months])
    return repeat_rows(
        current.select(
            *row_columns,
            (F.col("_i") + 1).cast("bigint").alias("version"),
            F.get(labels, F.col("_from")).alias("valid_from"),
            F.get(labels, F.get("_starts", F.col("_i") + 1)).alias("valid_to"),
            "_n",
        ),
        "_n",
    )
