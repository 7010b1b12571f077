"""Tables stay readable while loads replace them."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.plans import load_jobs, targets
from keyfold.plans.common import conformed_batch
from keyfold.plans.loads import load_period, load_period_by_month
from keyfold.plans.targets import CsvTarget, ParquetTarget, PeriodTarget
from keyfold.schema import TRIP_COLUMNS
from keyfold.sources import versions, workspace
from keyfold.sources.tables import TripTables
from keyfold.sources.versions import ConcurrentLoadError, outdated_folders, publish, read_version, version_numbers
from keyfold.sources.workspace import new_work_folder

L = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _bag(df):
    return Counter(tuple(r) for r in df.select(*TRIP_COLUMNS).collect())


@pytest.fixture()
def tables(spark, data_dir):
    return TripTables(spark, f"{data_dir}/sf0.001")


def _watched(monkeypatch, look):
    """Have ``look`` called before and after every step that a load makes in the file system."""
    for name in ("list_children", "make_folder", "read_note", "rename", "write_note"):
        step = getattr(workspace, name)

        def watched(*args, step=step):
            look()
            result = step(*args)
            look()
            return result

        monkeypatch.setattr(versions, name, watched)


STORES = {
    "whole": (lambda path: ParquetTarget(path), lambda store, t: store.replace(t.target()),
              lambda store, t: load_period(t.batches(), "2025-01", store, L)),
    "months": (lambda path: PeriodTarget(path), lambda store, t: store.write_all(t.target()),
               lambda store, t: load_period_by_month(t.batches(), "2025-01", store, L)),
    "plain files": (lambda path: ParquetTarget(path), lambda store, t: t.target().write.parquet(store.path),
                    lambda store, t: load_period(t.batches(), "2025-01", store, L)),
    "csv": (lambda path: CsvTarget(path), lambda store, t: store.replace(store_rows(t)),
            lambda store, t: load_period(t.batches(), "2025-01", store, None, stamp="none", add_key_hash=True)),
}


def store_rows(t):
    from keyfold.operators.merge import with_key_hash

    return with_key_hash(t.target().select(*TRIP_COLUMNS))


@pytest.mark.parametrize("kind", STORES)
def test_readers_see_the_old_or_the_new_table_at_every_step(spark, tables, monkeypatch, kind):
    make, fill, load = STORES[kind]
    store = make(new_work_folder(spark, "test-read-during-load"))
    fill(store, tables)
    old = store.read(spark)
    rows = old.count()
    seen, busy = [], []

    def look():
        if not busy:  # the reader takes the same steps
            busy.append(True)
            seen.append(store.read(spark).count())
            busy.clear()

    with monkeypatch.context() as patched:
        _watched(patched, look)
        load(store, tables)
    new = store.read(spark).count()
    assert new != rows and len(seen) > 4
    assert set(seen) == {rows, new} and seen == sorted(seen, key=lambda n: n == new)
    assert old.count() == rows  # a frame made before the load still finds its files


def test_a_stopped_load_leaves_the_old_table(spark, tables, monkeypatch):
    store = PeriodTarget(new_work_folder(spark, "test-stopped-load"))
    store.write_all(tables.target())
    before = _bag(store.read(spark))

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(versions, "rename", stopped)
        with pytest.raises(KeyboardInterrupt):
            load_period_by_month(tables.batches(), "2025-01", store, L)
    assert _bag(store.read(spark)) == before
    load_period_by_month(tables.batches(), "2025-01", store, L)
    assert _bag(store.read(spark)) != before
    assert _bag(store.read(spark, version=1)) == before


def test_a_load_that_was_overtaken_is_refused(spark):
    path = new_work_folder(spark, "test-overtaken")
    store = ParquetTarget(path, spark.range(0).schema)
    store.replace(spark.range(3))
    slow = read_version(spark, path)
    store.replace(spark.range(5))
    with pytest.raises(ConcurrentLoadError):
        publish(spark, path, slow.parts, slow)
    assert store.read(spark).count() == 5
    assert version_numbers(spark, path) == [1, 2]
    assert store.read(spark, version=1).count() == 3
    with pytest.raises(ValueError):
        store.read(spark, version=7)


def test_outdated_folders_are_those_no_version_in_use_names(spark, tables):
    store = PeriodTarget(new_work_folder(spark, "test-outdated"))
    store.write_all(tables.target())
    assert outdated_folders(spark, store.path) == []
    december = tables.target().where("date_format(tpep_pickup_datetime, 'yyyy-MM') = '2024-12'")
    store.upsert(december)
    old = outdated_folders(spark, store.path)
    assert [f.rsplit("/", 1)[1] for f in old] == ["pickup_period=2024-12"]
    assert outdated_folders(spark, store.path, keep=2) == []


def test_plain_month_folders_are_taken_over(spark, tables):
    path = new_work_folder(spark, "test-plain-months")
    targets.with_period(tables.target()).write.partitionBy("pickup_period").parquet(path)
    store, copy = PeriodTarget(path), ParquetTarget(new_work_folder(spark, "test-plain-copy"))
    assert _bag(store.read(spark)) == _bag(tables.target())
    copy.replace(tables.target())
    load_period_by_month(tables.batches(), "2025-01", store, L)
    load_period(tables.batches(), "2025-01", copy, L)
    assert _bag(store.read(spark)) == _bag(copy.read(spark))


def test_the_csv_job_returns_the_rows_it_wrote(spark, tables):
    folder = new_work_folder(spark, "test-csv-job")
    got = load_jobs.sink_csv_single_job(spark, tables.root, folder)
    assert _bag(got) == _bag(conformed_batch(tables, "2025-01"))
    assert got.select(F.input_file_name()).distinct().count() == 1
