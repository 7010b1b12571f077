"""Monthly loads against Parquet and CSV targets: missing months, reruns, sequences,
month-partitioned upserts, and a failed write that must leave the target intact."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.operators.merge import merge_scd1
from keyfold.plans.common import conformed_batch
from keyfold.plans.loads import load_period, load_periods, rebuild_from_history
from keyfold.plans.targets import CsvTarget, ParquetTarget, PeriodTarget
from keyfold.schema import TRIP_COLUMNS
from keyfold.sources.tables import TripTables
from keyfold.sources.workspace import new_work_folder

L = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _bag(df, columns=TRIP_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture()
def tables(spark, data_dir):
    return TripTables(spark, f"{data_dir}/sf0.001")


@pytest.fixture()
def parquet_target(spark, tables):
    store = ParquetTarget(new_work_folder(spark, "test-target"))
    tables.target().write.parquet(store.path)
    return store


def test_missing_month_leaves_target(spark, tables, parquet_target):
    before = _bag(parquet_target.read(spark), parquet_target.read(spark).columns)
    report = load_period(tables.batches(), "2031-07", parquet_target, L)
    assert report.status == "missing"
    after = parquet_target.read(spark)
    assert _bag(after, after.columns) == before


def test_load_reports_rows_and_is_idempotent(spark, tables, parquet_target):
    expected = _bag(merge_scd1(tables.target().select(*TRIP_COLUMNS), conformed_batch(tables, "2025-01")))
    report = load_period(tables.batches(), "2025-01", parquet_target, L)
    assert report.status == "loaded"
    assert report.batch_rows == tables.batches().where("batch_month = '2025-01'").count()
    first = parquet_target.read(spark)
    assert _bag(first) == expected
    assert {r[0] for r in first.select("CREATE_TS").distinct().collect()} == {dt.datetime(2025, 2, 1)}
    load_period(tables.batches(), "2025-01", parquet_target, L)
    assert _bag(parquet_target.read(spark)) == expected


def test_failed_write_leaves_target_intact(spark, tables, parquet_target):
    before = _bag(parquet_target.read(spark))
    poisoned = tables.batches().withColumn(
        "fare_amount", F.when(F.col("batch_month") == "2025-01", F.raise_error(F.lit("disk gone"))).otherwise(1.0)
    )
    with pytest.raises(Exception):
        load_period(poisoned, "2025-01", parquet_target, L)
    assert _bag(parquet_target.read(spark)) == before


def test_refused_load_leaves_target_intact(spark, tables, parquet_target):
    from keyfold.operators.merge import DuplicateKeyError

    before = _bag(parquet_target.read(spark))
    month = tables.batches().where("batch_month = '2025-01'")
    with pytest.raises(DuplicateKeyError):
        load_period(month.union(month), "2025-01", parquet_target, L, duplicates="fail")
    assert _bag(parquet_target.read(spark)) == before


def test_rows_that_do_not_fit_are_set_aside(spark, data_dir):
    from keyfold.plans.reports import validate_batch_rows_job

    root, aside = new_work_folder(spark, "test-unfit"), new_work_folder(spark, "test-quarantine")
    # Made-up fares that are too large, for one vendor's trips.
    unfit = F.when(F.col("VendorID") == 1, F.lit(1e12)).otherwise(F.col("fare_amount"))
    TripTables(spark, f"{data_dir}/odd").batches().withColumn("fare_amount", unfit).write.parquet(f"{root}/trip_batch.parquet")
    valid = validate_batch_rows_job(spark, root, quarantine=aside)
    rejected = spark.read.parquet(aside).collect()
    batch = TripTables(spark, root).batches().where("batch_month = '2025-01'")
    assert valid.count() + len(rejected) == batch.count()
    assert len(rejected) == batch.where("VendorID = 1").count() > 0
    assert {(r.VendorID, *r.failed_columns) for r in rejected} == {(1, "fare_amount")}


def test_sequence_equals_latest_month_per_key(spark, tables, parquet_target):
    months = ["2024-12", "2025-01", "2025-02", "2025-03"]
    load_periods(tables.batches(), list(reversed(months)), parquet_target, L)  # sorted by the load
    keys = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    history = rebuild_from_history(tables.batches().where(F.col("batch_month").isin(months)))
    untouched = tables.target().select(*TRIP_COLUMNS).join(
        history.select(*[F.col(k).alias("_" + k) for k in keys]),
        [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys],
        "left_anti",
    )
    assert _bag(parquet_target.read(spark)) == _bag(history) + _bag(untouched)


def test_period_target_rewrites_only_touched_months(spark, tables):
    store = PeriodTarget(new_work_folder(spark, "test-by-month"))
    store.write_all(tables.target())

    def files(period):
        month = store.read(spark).where(F.col("pickup_period") == period)
        return {r[0] for r in month.select(F.input_file_name()).distinct().collect()}

    october = files("2024-10")
    batch = conformed_batch(tables, "2025-01").withColumn("CREATE_TS", F.lit(L).cast("timestamp"))
    touched = {r[0] for r in batch.select(F.date_format("tpep_pickup_datetime", "yyyy-MM")).distinct().collect()}
    assert "2024-10" not in touched
    store.upsert(batch)
    assert files("2024-10") == october
    expected = _bag(merge_scd1(tables.target().select(*TRIP_COLUMNS), conformed_batch(tables, "2025-01")))
    assert _bag(store.read(spark)) == expected


def test_csv_target_first_load_and_round_trip(spark, tables):
    store = CsvTarget(new_work_folder(spark, "test-csv"))
    assert store.read(spark).count() == 0
    load_period(tables.batches(), "2025-01", store, None, stamp="none", add_key_hash=True)
    written = store.read_written(spark)
    expected = _bag(conformed_batch(tables, "2025-01"))
    assert _bag(written) == expected
    assert written.where("key_hash IS NULL").count() == 0
    load_period(tables.batches(), "2025-01", store, None, stamp="none", add_key_hash=True)
    assert _bag(store.read(spark)) == expected


def test_period_target_keeps_rows_without_pickup_time(spark):
    from keyfold.schema import TARGET_SCHEMA

    t0 = dt.datetime(2024, 10, 1, 8)
    stamp = dt.datetime(2025, 1, 1)

    def row(vendor, pickup, fare):
        from decimal import Decimal

        money = [Decimal(fare)] + [None] * 9
        return (vendor, pickup, t0, 1, Decimal("1.00"), None, "N", 1, 2, 1, *money, stamp)

    store = PeriodTarget(new_work_folder(spark, "test-null-period"))
    # Made-up trips: two without a pickup time, one in October.
    store.write_all(spark.createDataFrame([row(1, None, "5"), row(2, None, "6"), row(1, t0, "7")], TARGET_SCHEMA))
    store.upsert(spark.createDataFrame([row(1, None, "50"), row(3, t0, "9")], TARGET_SCHEMA))
    got = Counter((r.VendorID, r.tpep_pickup_datetime, str(r.fare_amount)) for r in store.read(spark).collect())
    assert got == Counter([(1, None, "50.00"), (2, None, "6.00"), (1, t0, "7.00"), (3, t0, "9.00")])


def test_load_removes_its_staged_copies(spark, tables):
    import os

    from keyfold.schema import TRIP_COLUMNS as COLUMNS
    from keyfold.sources.workspace import list_children, shared_folder

    folder = new_work_folder(spark, "test-csv-clean")
    os.makedirs(folder.replace("file:", ""))
    # A made-up older CSV target: header, one trip, one unreadable line.
    line = "1,2024-10-31T16:04:26.000+05:30,2024-10-31T16:08:40.000+05:30,1,1.59,1,N,39,148,2,10.2,0.0,0.5,0.0,0.0,1.0,14.2,2.5,0.0,"
    with open(folder.replace("file:", "") + "/part-00000.csv", "w") as fh:
        fh.write(",".join(COLUMNS) + "\n" + line + "\n" + "abc\n")
    work = f"{shared_folder(spark)}/keyfold-work"
    before = set(list_children(spark, work))
    load_period(tables.batches(), "2025-01", CsvTarget(folder), None, stamp="none", add_key_hash=True)
    made = set(list_children(spark, work)) - before
    assert [n for n in made if n.startswith("rejected-lines-")]
    assert not [n for n in made if n.startswith(("staging-", "csv-import-"))]
    assert CsvTarget(folder).read_written(spark).count() == tables.batches().where("batch_month = '2025-01'").count() + 1


def test_month_load_skips_missing_and_counts_rows(spark, tables):
    from keyfold.plans.loads import load_period_by_month

    store = PeriodTarget(new_work_folder(spark, "test-month-load"))
    store.write_all(tables.target())
    assert load_period_by_month(tables.batches(), "2031-07", store, L).status == "missing"
    report = load_period_by_month(tables.batches(), "2025-01", store, L)
    assert report.batch_rows == tables.batches().where("batch_month = '2025-01'").count()
    expected = _bag(merge_scd1(tables.target().select(*TRIP_COLUMNS), conformed_batch(tables, "2025-01")))
    assert _bag(store.read(spark)) == expected


def test_single_file_target_keeps_nulls_over_two_loads(spark, data_dir, tables):
    from keyfold.plans.load_jobs import load_to_files_job, sink_csv_single_job

    folder = new_work_folder(spark, "test-csv-twice")
    want = conformed_batch(tables, "2025-01")
    for period in ("2025-01", "2025-02"):
        got = sink_csv_single_job(spark, tables.root, folder, period)
    assert _bag(got) == _bag(merge_scd1(want, conformed_batch(tables, "2025-02")))
    # A month without a delivery leaves the rows, their types and their fingerprints.
    again = load_to_files_job(spark, tables.root, folder, "2031-07")
    assert _bag(again) == _bag(got)
    assert again.where("key_hash IS NULL").count() == 0


def test_overlapping_loads_keep_their_own_staged_copies(spark):
    from keyfold.sinks.files import stage
    from keyfold.sources.workspace import path_exists, transient_scope
    from threading import Thread

    with transient_scope(spark):
        _, folder = stage(spark.range(3))

        def other():
            with transient_scope(spark):
                stage(spark.range(1))

        thread = Thread(target=other)
        thread.start()
        thread.join()
        assert path_exists(spark, folder)
    assert not path_exists(spark, folder)


def test_csv_text_survives_exactly(spark):
    from keyfold.sinks.files import read_csv, replace_csv

    folder = new_work_folder(spark, "test-csv-text")
    rows = [(" N ",), ("",), (None,), ('a "quoted", text',), ("\\",)]
    replace_csv(spark.createDataFrame(rows, "flag string"), folder)
    assert sorted(map(str, read_csv(spark, folder, spark.createDataFrame(rows, "flag string").schema).collect())) == sorted(
        map(str, spark.createDataFrame(rows, "flag string").collect())
    )


def test_rows_repeat_by_large_counts(spark):
    from keyfold.operators.joins import repeat_rows

    rows = spark.createDataFrame([("a", 1), ("b", 7), ("c", 100), ("d", 64)], "k string, n bigint")
    assert {r.k: r["count"] for r in repeat_rows(rows, "n", step=4).groupBy("k").count().collect()} == {"a": 1, "b": 7, "c": 100, "d": 64}
    huge = spark.createDataFrame([("a", 2**33)], "k string, n bigint")
    assert repeat_rows(huge, "n").take(5) == [("a",)] * 5
