"""Monthly loads: one period's batch folded into a target store, stamped and committed.

A load conforms the batch to the target's declared types, merges it by business key
(incoming rows win by default), stamps ``CREATE_TS`` and replaces the target through a
staged write.  A period with no delivered rows is reported as missing and the target is
left exactly as it was; any other read error fails the load.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyfold.functions.conform import conform_trips
from keyfold.functions.keys import null_safe_equal
from keyfold.operators.joins import rows_with_key, rows_without_key
from keyfold.operators.merge import merge, with_key_hash
from keyfold.plans.targets import ParquetTarget, split_by_months
from keyfold.schema import KEY_COLUMNS, LOAD_STAMP_COLUMN, TRIP_COLUMNS
from keyfold.sources.parquet import read_period
from keyfold.sources.workspace import transient_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Outcome of one monthly load."""

    period: str
    status: str  # "loaded", "withdrawn" or "missing"
    batch_rows: int = 0


def stamp_all(rows: DataFrame, load_ts: datetime) -> DataFrame:
    """Every row stamped with the load instant (the stamp means 'last load')."""
    return rows.withColumn(LOAD_STAMP_COLUMN, F.lit(load_ts).cast("timestamp"))


def merge_keep_first_stamp(
    target: DataFrame, batch: DataFrame, load_ts: datetime, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Type 1 upsert where ``CREATE_TS`` records when a key was first loaded.

    Unmatched target rows keep their stamp; batch rows of a key the target held take
    the earliest stamp of that key's target rows; batch rows of new keys take
    ``load_ts``.  The target rows of the batch's keys are reduced to one stamp per key
    before the join."""
    renamed = [f"_f_{k}" for k in keys]
    # Only target rows of keys the batch holds can lend their stamp.
    first = (
        rows_with_key(target, batch, keys)
        .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], LOAD_STAMP_COLUMN)
        .groupBy(*renamed)
        .agg(F.min(LOAD_STAMP_COLUMN).alias("_first"))
    )
    stamped = batch.join(first, null_safe_equal(keys, renamed), "left").select(
        *TRIP_COLUMNS,
        F.coalesce(F.col("_first"), F.lit(load_ts).cast("timestamp")).alias(LOAD_STAMP_COLUMN),
    )
    kept = rows_without_key(target.select(*TRIP_COLUMNS, LOAD_STAMP_COLUMN), batch, keys)
    return kept.unionByName(stamped)


def merged_state(
    current: DataFrame,
    batch: DataFrame,
    load_ts: datetime | None,
    on_match: str = "overwrite",
    stamp: str = "all",
    add_key_hash: bool = False,
    duplicates: str = "keep",
    order_by: Sequence[str] = (),
    by_month: bool = False,
) -> DataFrame:
    """The target after one load, before it is written.

    ``stamp``: ``"all"`` restamps every row with ``load_ts``; ``"first"`` keeps each key's
    first load time (Type 1 only); ``"none"`` leaves the 20 trip columns unstamped.
    ``duplicates`` and ``order_by`` are the batch's duplicate-key policy (see
    :func:`keyfold.operators.merge.merge`).  ``by_month`` reads ``current`` twice, so that
    only rows of the months the batch touches are shuffled (not for ``stamp="first"``)."""
    if stamp == "first":
        if duplicates != "keep":
            batch = merge(batch.limit(0), batch, on_match="overwrite", duplicates=duplicates, order_by=order_by)
        out = merge_keep_first_stamp(current, batch, load_ts)
    else:
        rows = current.select(*TRIP_COLUMNS)
        touched, others = split_by_months(rows, batch) if by_month else (rows, rows.limit(0))
        out = merge(touched, batch, on_match=on_match, duplicates=duplicates, order_by=order_by).unionByName(others)
        if stamp == "all":
            out = stamp_all(out, load_ts)
    return with_key_hash(out) if add_key_hash else out


def load_period(
    batches: DataFrame,
    period: str,
    target,
    load_ts: datetime,
    on_match: str = "overwrite",
    stamp: str = "all",
    add_key_hash: bool = False,
    duplicates: str = "keep",
    order_by: Sequence[str] = (),
) -> LoadReport:
    """Load the batch of ``period`` from ``batches`` (all deliveries) into ``target``.

    ``target`` is a store with ``read(spark)`` and ``replace(df)`` (see
    ``keyfold.plans.targets``).  The batch row count is observed during the write, so
    the batch is scanned once."""
    spark = batches.sparkSession
    raw = read_period(batches, period)
    if raw is None:
        log.warning("no batch delivered for %s: load skipped, target unchanged", period)
        return LoadReport(period, "missing")
    observed = Observation(f"batch_{period}")
    batch = conform_trips(raw).observe(observed, F.count(F.lit(1)).alias("rows"))
    with transient_scope(spark):
        state = merged_state(
            target.read(spark), batch, load_ts, on_match, stamp, add_key_hash, duplicates, order_by,
            by_month=isinstance(target, ParquetTarget),
        )
        target.replace(state)
    rows = int(observed.get["rows"])
    log.info("loaded %s: %d batch rows", period, rows)
    return LoadReport(period, "loaded", rows)


def load_period_by_month(
    batches: DataFrame,
    period: str,
    target,
    load_ts: datetime,
    duplicates: str = "keep",
    order_by: Sequence[str] = (),
) -> LoadReport:
    """Type 1 load of ``period`` into a target stored by pickup month
    (``keyfold.plans.targets.PeriodTarget``): only the months the batch touches are read
    and rewritten.  Batch rows are stamped with ``load_ts``; rows of untouched keys keep
    their stamp.  A period with no delivered rows leaves the target as it was."""
    raw = read_period(batches, period)
    if raw is None:
        log.warning("no batch delivered for %s: load skipped, target unchanged", period)
        return LoadReport(period, "missing")
    observed = Observation(f"batch_{period}")
    batch = conform_trips(raw).observe(observed, F.count(F.lit(1)).alias("rows"))
    if duplicates != "keep":
        batch = merge(batch.limit(0), batch, duplicates=duplicates, order_by=order_by)
    target.upsert(stamp_all(batch, load_ts))
    rows = int(observed.get["rows"])
    log.info("loaded %s by month: %d batch rows", period, rows)
    return LoadReport(period, "loaded", rows)


def withdraw_period(
    batches: DataFrame, period: str, target, load_ts: datetime, first_version: int = 1
) -> LoadReport:
    """Take the delivery of ``period`` back out of a target stored by pickup month, as if it
    had never been loaded.  ``batches`` holds all other deliveries that were loaded and not
    withdrawn, and the withdrawn one; ``first_version`` is the table from before them.

    Rows that come back from another delivery are stamped with ``load_ts``."""
    raw = read_period(batches, period)
    if raw is None:
        log.warning("no batch delivered for %s: target unchanged", period)
        return LoadReport(period, "missing")
    delivery = conform_trips(raw)
    near, _ = split_by_months(batches.where(F.col("batch_month") != period), delivery)
    others = rows_with_key(near, delivery)
    target.withdraw(delivery, stamp_all(rebuild_from_history(others), load_ts), first_version)
    return LoadReport(period, "withdrawn")


def load_periods(
    batches: DataFrame,
    periods: Sequence[str],
    target,
    load_ts: Sequence[datetime] | datetime,
    **options,
) -> list[LoadReport]:
    """Load several periods in ascending period order, one committed target state after
    each, as repeated monthly runs would.  ``load_ts`` is one instant per period (in
    period order) or a single instant for all."""
    ordered = sorted(periods)
    stamps = list(load_ts) if isinstance(load_ts, (list, tuple)) else [load_ts] * len(ordered)
    return [
        load_period(batches, p, target, ts, **options) for p, ts in zip(ordered, stamps)
    ]


def rebuild_from_history(
    batches: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """The current-state table rebuilt from every delivered period, from no target.

    Replaying Type 1 loads in ascending period order leaves, for each key, exactly the
    rows of the latest period that holds it (a later period replaces all of a key's
    rows, an earlier one can never bring them back).  That replay is folded into one
    pass: the latest period per key (a map-side combined aggregate), then a semi-join
    keeping the rows of that period.  The result is conformed to the target's types."""
    renamed = [f"_h_{k}" for k in keys]
    latest = (
        batches.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(by))
        .groupBy(*renamed)
        .agg(F.max(by).alias("_latest"))
    )
    kept = batches.join(
        latest, null_safe_equal(keys, renamed) & (F.col(by) == F.col("_latest")), "left_semi"
    )
    return conform_trips(kept)
