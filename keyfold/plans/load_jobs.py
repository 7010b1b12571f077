"""Load jobs over a folder of trip tables.  Jobs that write take the target's path."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.changes import change_summary, classify_changes
from keyfold.operators.merge import merge_scd1
from keyfold.plans.common import (
    DEFAULT_LOAD_TS,
    DEFAULT_PERIOD,
    SQL_CONFORMED_BATCH,
    SQL_CONFORMED_COLUMNS,
    conformed_batch,
    sql_key_match,
    tables,
)
from keyfold.plans.loads import (
    load_period,
    load_period_by_month,
    load_periods,
    merge_keep_first_stamp,
    rebuild_from_history,
)
from keyfold.plans.targets import CsvTarget, ParquetTarget, PeriodTarget
from keyfold.schema import (
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    KEY_COLUMNS,
    TARGET_SCHEMA,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)
from keyfold.sources.csv import check_lines, split_checked
from keyfold.sinks.files import read_csv, replace_csv, stage
from keyfold.sources.parquet import read_target_or_empty
from keyfold.sources.snapshot import snapshot
from keyfold.sources.workspace import new_work_folder, transient_scope

log = logging.getLogger(__name__)

SEQUENCE_PERIODS = ("2024-12", "2025-01", "2025-02", "2025-03")
SEQUENCE_LOAD_TS = datetime(2025, 4, 30, tzinfo=timezone.utc)


def load_keep_first_stamp_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Type 1 load of the period whose CREATE_TS keeps each key's first load time."""
    t = tables(spark, root)
    return merge_keep_first_stamp(t.target(), conformed_batch(t, period), load_ts)


def rebuild_target_from_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table rebuilt from every delivered month, from no target."""
    return rebuild_from_history(tables(spark, root).batches())


def month_partitioned_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The target written as Parquet with one folder per pickup month, read back."""
    store = PeriodTarget(out or new_work_folder(spark, "by-month"))
    store.write_all(tables(spark, root).target())
    return store.read(spark)


def cache_target_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Count, preview, change report and merge of a load, all over one snapshot of the
    target, which stays the same if the target is replaced meanwhile and is removed when
    the load is done.  Returns the target's rows."""
    t = tables(spark, root)
    with snapshot(t.target(), "reliable") as held:
        trips, batch = held.select(*TRIP_COLUMNS), conformed_batch(t, period)
        summary = change_summary(classify_changes(trips, batch)).collect()
        merged = merge_scd1(trips, batch).count()
        log.info("target snapshot: %d rows, preview %s, changes %s, merged %d", held.count(), held.take(5), summary, merged)
    return t.target()


def scan_target_or_empty_job(spark: SparkSession, target_dir: str) -> DataFrame:
    """A target directory of part files, or an empty typed table when it is absent."""
    return read_target_or_empty(spark, target_dir, TARGET_SCHEMA)


def sink_csv_job(spark: SparkSession, root: str, target_dir: str) -> DataFrame:
    """The target written as a CSV directory (header in every part), replacing what was
    there, then read back with the target's schema."""
    target = tables(spark, root).target()
    replace_csv(target, target_dir)
    return read_csv(spark, target_dir, TARGET_SCHEMA)


def sink_csv_single_job(
    spark: SparkSession, root: str, target_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Type 1 merge of the period into the CSV target it was read from, written back as
    one CSV file; it takes the place of the old files only once it is complete."""
    t = tables(spark, root)
    store = CsvTarget(target_dir, single_file=True)
    with transient_scope(spark):
        merged = merge_scd1(store.read(spark), conformed_batch(t, period))
        replace_csv(merged, target_dir, single_file=True)
    return read_csv(spark, target_dir, merged.schema)


def load_to_files_job(
    spark: SparkSession, root: str, target_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Monthly Type 1 load of the period into a CSV target directory; returns the rows
    read back from it (20 trip columns and key_hash)."""
    store = CsvTarget(target_dir)
    load_period(tables(spark, root).batches(), period, store, None, stamp="none", add_key_hash=True)
    return store.read_written(spark)


def load_to_parquet_job(
    spark: SparkSession, root: str, target_dir: str, period: str, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Monthly Type 1 load of the period into a Parquet target; the target afterwards."""
    store = ParquetTarget(target_dir)
    load_period(tables(spark, root).batches(), period, store, load_ts)
    return store.read(spark)


def rerun_same_month_job(
    spark: SparkSession, root: str, target_dir: str, period: str = DEFAULT_PERIOD, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """The same month loaded twice in a row; the table after the second run."""
    store = ParquetTarget(target_dir)
    batches = tables(spark, root).batches()
    load_period(batches, period, store, load_ts)
    load_period(batches, period, store, load_ts)
    return store.read(spark).select(*TRIP_COLUMNS)


def load_month_sequence_job(
    spark: SparkSession,
    root: str,
    target_dir: str,
    periods: tuple[str, ...] = SEQUENCE_PERIODS,
    load_ts: datetime = SEQUENCE_LOAD_TS,
) -> DataFrame:
    """Several months loaded in period order, one committed state after each."""
    store = ParquetTarget(target_dir)
    load_periods(tables(spark, root).batches(), periods, store, load_ts)
    return store.read(spark)


def load_changed_months_only_job(
    spark: SparkSession, root: str, target_dir: str, period: str = DEFAULT_PERIOD, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Type 1 load into a target stored by pickup month, rewriting only touched months."""
    store = PeriodTarget(target_dir)
    load_period_by_month(tables(spark, root).batches(), period, store, load_ts)
    return store.read(spark).drop("CREATE_TS")


def scan_missing_month_job(
    spark: SparkSession, root: str, target_dir: str, period: str = "2025-04", load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """A load asked for a month nothing was delivered for: reported, target untouched."""
    store = ParquetTarget(target_dir)
    report = load_period(tables(spark, root).batches(), period, store, load_ts)
    if report.status != "missing":
        raise RuntimeError(f"expected no batch for {period}, loaded {report.batch_rows} rows")
    return store.read(spark)


def import_csv_target_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Strict import of the CSV target's numbered lines: typed rows of the lines that
    parse completely, with file name and line number.  Every other data line is written
    with its file, line number and text to ``quarantine`` (a new folder under the shared
    work folder by default)."""
    # Parse once into a staged copy; the quarantine and the returned rows read it.
    checked, _ = stage(check_lines(tables(spark, root).csv_lines()), "csv-import")
    imported = split_checked(checked)
    imported.rejected.write.mode("errorifexists").parquet(
        quarantine or new_work_folder(spark, "rejected-lines")
    )
    return imported.rows


def csv_fields_sql(lines: str, strict: bool) -> str:
    """DuckDB statement reading trip rows from a table of CSV lines (``file_name``,
    ``line_no``, ``line``) the way the CSV readers do: split at commas, trim Unicode
    white space, read each field as its declared type.  ``strict`` keeps only lines of
    exactly 20 fully readable fields, with file name and line number."""
    space = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
    integer, decimal_ = "'[+-]?[0-9]+'", r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    stamp = r"'([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?'"

    def parse(i: int, c: str) -> str:
        r = f"r[{i + 1}]"
        if c in INTEGER_COLUMNS:
            return f"CASE WHEN regexp_full_match({r}, {integer}) THEN TRY_CAST({r} AS BIGINT) END AS {c}"
        if c in DECIMAL_COLUMNS:
            return f"CASE WHEN regexp_full_match({r}, {decimal_}) THEN TRY_CAST({r} AS DECIMAL(10,2)) END AS {c}"
        if c in TIMESTAMP_COLUMNS:
            return (
                f"CASE WHEN regexp_full_match({r}, {stamp}) THEN TRY_CAST(regexp_extract({r}, {stamp}, 1) || ' ' "
                f"|| regexp_extract({r}, {stamp}, 2) AS TIMESTAMP) END AS {c}"
            )
        return f"{r} AS {c}"

    readable = " AND ".join(f"(r[{i + 1}] IS NULL OR {c} IS NOT NULL)" for i, c in enumerate(TRIP_COLUMNS))
    header = ",".join(TRIP_COLUMNS)
    keep = "file_name, line_no, " if strict else ""
    return f"""WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM {lines}
WHERE NULLIF(regexp_replace(line, {space}, '', 'g'), '') IS NOT NULL
AND regexp_replace(line, {space}, '', 'g') <> '{header}'),
t AS (SELECT file_name, line_no, len(f) AS n, list_transform(f, lambda x: NULLIF(regexp_replace(x, {space}, '', 'g'), '')) AS r FROM l),
p AS (SELECT file_name, line_no, n, r, {", ".join(parse(i, c) for i, c in enumerate(TRIP_COLUMNS))} FROM t)
SELECT {keep}{", ".join(TRIP_COLUMNS)} FROM p{f" WHERE n = 20 AND {readable}" if strict else ""}"""


IMPORT_CSV_TARGET_SQL = csv_fields_sql("target_csv_lines", strict=True)

LOAD_KEEP_FIRST_STAMP_SQL = f"""WITH b AS ({SQL_CONFORMED_BATCH}),
f AS (SELECT {", ".join(KEY_COLUMNS)}, min(CREATE_TS) AS first_ts FROM trip_target GROUP BY ALL)
SELECT b.*, coalesce(f.first_ts, TIMESTAMPTZ '2025-02-01 00:00:00+00') AS CREATE_TS
FROM b LEFT JOIN f ON {sql_key_match('b', 'f')}
UNION ALL
SELECT * FROM trip_target t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {sql_key_match('t', 'b')})"""

REBUILD_TARGET_FROM_HISTORY_SQL = f"""SELECT {SQL_CONFORMED_COLUMNS} FROM (
SELECT *, max(batch_month) OVER (PARTITION BY {", ".join(KEY_COLUMNS)}) AS latest FROM trip_batch)
WHERE batch_month = latest"""

MONTH_PARTITIONED_EXPORT_SQL = "SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period FROM trip_target"

CACHE_TARGET_SQL = "SELECT * FROM trip_target"
