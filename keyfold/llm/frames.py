"""Helpers shared by the corpus operators: column names, staged tables, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.sources.workspace import new_work_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each with underscores appended until no column has it."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def set_aside(df: DataFrame, *results: str) -> tuple[DataFrame, list[F.Column]]:
    """``df`` with columns that bear a result's name renamed, and the columns that give
    all of them back under their own names."""
    clashing = {c: free_names(df, f"own_{c}")[0] for c in df.columns if c.lower() in results}
    return df.withColumnsRenamed(clashing), [F.col(clashing.get(c, c)).alias(c) for c in df.columns]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that a lost
    executor costs a re-read instead of a recomputation.  An enclosing
    :func:`~keyfold.sources.workspace.transient_scope` removes the copy at its end."""
    path = new_work_folder(df.sparkSession, purpose, transient=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def present(column: str) -> F.Column:
    """A text key that is never null and tells null from every other value."""
    return F.concat(F.when(F.col(column).isNull(), "0").otherwise("1"), F.coalesce(column, F.lit("")))


def with_running_total(
    df: DataFrame,
    group: list[str],
    bucket: str,
    order: list[str],
    value: F.Column,
    name: str,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows of the same group that come
    before this one.

    ``bucket`` must not decrease along ``order``.  Sums within a bucket are made where
    the bucket's rows are, and only one row per group and bucket is summed across them,
    so no group has to pass through one task.  Group columns must not be null.
    """
    total, before, amount = free_names(df, "bucket_total", "bucket_start", "amount")
    keyed = df.withColumn(amount, value)
    totals = keyed.groupBy(*group, bucket).agg(F.sum(amount).alias(total))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *group, bucket, F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(before)
    )
    inside = (
        Window.partitionBy(*group, bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(starts, [*group, bucket])
        .withColumn(name, F.col(before) + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop(before, amount)
    )
