"""Folding a batch into a target by business key.

Both inputs must carry the same columns (conform the batch first).  The result is a bag:
repeated rows and several rows per key are kept unless a policy below says otherwise.

``merge_scd1``            Type 1 upsert: for keys in the batch the batch rows replace the
                          target rows; every other target row stays.
``merge_keep_existing``   insert-only: target rows always stay; batch rows only add keys
                          the target lacks.
``merge_fingerprint_parity``  the historical behaviour of matching on the 32-bit key
                          fingerprint, where each target row is repeated once per batch
                          row sharing its fingerprint.  Kept so old outputs can be checked.
``merge_distinct_rows``   Type 1, then exact repeated rows collapsed.
``merge_strict``          Type 1 that refuses a batch holding a key more than once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import key_hash
from keyfold.operators.joins import repeat_rows, rows_without_key
from keyfold.schema import KEY_COLUMNS, KEY_HASH_COLUMN, TRIP_COLUMNS


def merge_scd1(target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Every batch row plus every target row whose key matches no batch row."""
    return rows_without_key(target, batch, keys).unionByName(batch)


def without_outdated(
    batch: DataFrame, target: DataFrame, versions: Sequence[str], keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Batch rows except those whose key the target holds in a newer version.  Versions
    compare by the columns ``versions`` in turn; null is older than any value."""
    versioned = reduce(or_, [F.col(v).isNotNull() for v in versions])
    newest = (
        target.where(versioned)
        .select(F.struct(*keys).alias("_held"), F.struct(*versions).alias("_version"))
        .groupBy("_held")
        .agg(F.max("_version").alias("_newest"))
    )
    outdated = (F.struct(*keys) == F.col("_held")) & (F.col("_newest") > F.struct(*versions))
    return batch.join(newest, outdated, "left_anti")


def merge_keep_existing(
    target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Every target row plus every batch row whose key matches no target row."""
    return target.unionByName(rows_without_key(batch, target, keys))


def latest_per_key(
    batch: DataFrame, order_by: Sequence[str], keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """One row per key: the greatest by ``order_by``, ties broken by every other column,
    so the choice is the same on every run.  Computed with ``max_by``, a partial
    aggregate, so a key holding a third of all rows is never gathered into one task."""
    others = [c for c in batch.columns if c not in keys and c not in order_by]
    order = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])
    picked = batch.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), order).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in batch.columns])


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    on_match: str = "overwrite",
    duplicates: str = "keep",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Fold ``batch`` into ``target`` by key.

    ``on_match``: ``"overwrite"`` (Type 1 upsert) or ``"keep"`` (insert-only).
    ``duplicates`` says what to do with a key the batch holds several times:
    ``"keep"`` the whole group (a charge and its reversal both stay), ``"latest"`` keep
    only the row greatest by ``order_by``, or ``"fail"`` (raise
    :class:`DuplicateKeyError` with the report, before anything is written)."""
    if duplicates == "latest":
        if not order_by:
            raise ValueError("duplicates='latest' needs order_by columns")
        batch = latest_per_key(batch, order_by, keys)
    elif duplicates == "fail":
        report = duplicate_key_report(batch, keys, batch.columns)
        if report.take(1):
            raise DuplicateKeyError(report)
    elif duplicates != "keep":
        raise ValueError(f"duplicates must be 'keep', 'latest' or 'fail', not {duplicates!r}")
    if on_match == "overwrite":
        return merge_scd1(target, batch, keys)
    if on_match == "keep":
        return merge_keep_existing(target, batch, keys)
    raise ValueError(f"on_match must be 'overwrite' or 'keep', not {on_match!r}")


def with_key_hash(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """``df`` with the 32-bit key fingerprint appended as ``key_hash``."""
    return df.withColumn(KEY_HASH_COLUMN, key_hash(keys))


def merge_fingerprint_parity(
    target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS, many: int = 100
) -> DataFrame:
    """Insert-only merge matched on the 32-bit fingerprint, with its multiplicities.

    Each target row appears *n* times, *n* = batch rows with the same ``key_hash``
    (once when *n* = 0), plus every batch row whose ``key_hash`` no target row has.
    Distinct keys that share a fingerprint therefore match, and all keys with a null
    part (fingerprint 42) match each other.  The batch is reduced to counts per
    fingerprint before the join, so the hot fingerprint 42 is one row on that side.  Target
    rows to be repeated ``many`` times or more are first dealt out evenly over all tasks.
    """
    t = with_key_hash(target, keys)
    b = with_key_hash(batch, keys)
    counts = b.groupBy(KEY_HASH_COLUMN).agg(F.count(F.lit(1)).alias("_n"))
    # One batch row in ``many`` has such a fingerprint at most.
    hot = F.broadcast(counts.where(F.col("_n") >= many))
    tasks = 4 * target.sparkSession.sparkContext.defaultParallelism
    often = t.join(hot, KEY_HASH_COLUMN).repartition(tasks)
    seldom = t.join(hot, KEY_HASH_COLUMN, "left_anti").join(counts.where(F.col("_n") < many), KEY_HASH_COLUMN, "left")
    kept = often.unionByName(seldom.withColumn("_n", F.coalesce(F.col("_n"), F.lit(1))))
    kept = repeat_rows(kept, "_n").select(*t.columns)
    new = b.join(t.select(KEY_HASH_COLUMN).distinct(), KEY_HASH_COLUMN, "left_anti")
    return kept.unionByName(new)


def merge_distinct_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Type 1 upsert, then each distinct row (null equal to null) kept once.

    Rows of one key that differ in any column, such as a charge and its reversal, all
    stay.  Copies collapse in the map-side partial aggregate before any shuffle."""
    return merge_scd1(target, batch, keys).distinct()


def duplicate_key_report(
    batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS, row_columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Keys holding two or more rows: the key parts, ``rows`` and ``distinct_rows``
    (distinct over ``row_columns``, null equal to null).

    Two partial aggregates, first per distinct row then per key, so neither a hot key
    nor a hot group of copies is ever gathered into one task."""
    other = [c for c in row_columns if c not in keys]
    per_row = batch.groupBy(*keys, *other).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2)


class DuplicateKeyError(ValueError):
    """A strict merge met a batch that holds some key more than once."""

    def __init__(self, report: DataFrame):
        super().__init__("the batch holds keys with more than one row; see .report")
        self.report = report


def merge_strict(
    target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Type 1 upsert that first checks the batch keys are unique.

    Raises :class:`DuplicateKeyError` carrying the duplicate-key report, before
    anything is written, when some key has two or more batch rows."""
    report = duplicate_key_report(batch, keys)
    if report.take(1):
        raise DuplicateKeyError(report)
    return merge_scd1(target, batch, keys)
