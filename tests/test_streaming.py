"""File-arrival loads and monitors on landing folders built from the given tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.plans.targets import PeriodTarget
from keyfold.schema import TRIP_COLUMNS
from keyfold.sources.tables import TripTables
from keyfold.sources.versions import version_numbers
from keyfold.sources.workspace import list_children, make_folder, new_work_folder, rename
from keyfold.streaming import arrivals


def _land(spark, batches, landing, names):
    make_folder(spark, landing)
    for name in names:
        written = new_work_folder(spark, "test-landing-file")
        batches.where(F.col("source_file") == name).coalesce(1).write.parquet(written)
        part = [p for p in list_children(spark, written) if p.startswith("part-")][0]
        rename(spark, f"{written}/{part}", f"{landing}/{name}")


@pytest.fixture()
def inputs(spark, data_dir):
    t = TripTables(spark, f"{data_dir}/sf0.001")
    names = [r[0] for r in t.manifest().orderBy("delivered_at", "file_name").select("file_name").collect()]
    return t, names


def _bag(df):
    return Counter(tuple(r) for r in df.select(*TRIP_COLUMNS).collect())


def _run(spark, t, names, stops, target=None):
    landing = new_work_folder(spark, "test-landing")
    checkpoint = new_work_folder(spark, "test-checkpoint")
    target = target or PeriodTarget(new_work_folder(spark, "test-stream-target"))
    target.write_all(t.target())
    start = 0
    for stop in [*stops, len(names)]:
        _land(spark, t.batches(), landing, names[start:stop])
        arrivals.start_file_arrival_load(spark, landing, target, checkpoint, t.manifest()).awaitTermination()
        start = stop
    return target.read(spark)


def test_restart_equals_uninterrupted_run(spark, inputs):
    t, names = inputs
    whole = _run(spark, t, names, [])
    restarted = _run(spark, t, names, [1, 3])
    assert _bag(whole) == _bag(restarted)
    # The last-applied file holding a key wins: the resent February file comes last.
    resent = t.batches().where(F.col("source_file").endswith("-resent.parquet"))
    assert resent.count() > 0


def test_files_that_are_there_are_folded_in_together(spark, inputs):
    t, names = inputs
    landing, table = new_work_folder(spark, "test-landing"), new_work_folder(spark, "test-stream-target")
    target = PeriodTarget(table)
    target.write_all(t.target())
    _land(spark, t.batches(), landing, names)
    arrivals.start_file_arrival_load(
        spark, landing, target, new_work_folder(spark, "test-checkpoint"), t.manifest()
    ).awaitTermination()
    assert version_numbers(spark, table) == [1, 2]


def test_a_restart_folds_in_what_landed_meanwhile_at_once(spark, inputs):
    t, names = inputs
    target = PeriodTarget(new_work_folder(spark, "test-stream-target"))
    _run(spark, t, names, [2], target)
    assert version_numbers(spark, target.path) == [1, 2, 3]


def test_files_may_land_in_any_order(spark, inputs):
    t, names = inputs
    assert _bag(_run(spark, t, names[::-1], [2])) == _bag(_run(spark, t, names, []))


def test_latest_file_rows_within_one_micro_batch(spark, inputs):
    t, names = inputs
    rows = arrivals.latest_file_rows(arrivals.with_delivery(t.batches(), t.manifest()))
    # Every key keeps rows of exactly one file.
    keys = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    per_key = rows.groupBy(*keys).agg(F.count_distinct("source_file").alias("files"))
    assert per_key.where("files > 1").count() == 0


def test_monitor_counts_survive_restart(spark, inputs):
    t, names = inputs
    landing = new_work_folder(spark, "test-monitor-landing")
    checkpoint = new_work_folder(spark, "test-monitor-checkpoint")
    out = new_work_folder(spark, "test-monitor-out")
    for part in (names[:2], names[2:]):
        _land(spark, t.batches(), landing, part)
        arrivals.start_rows_per_month_monitor(spark, landing, out, checkpoint).awaitTermination()
    got = {r.batch_month: (r.rows, r.files) for r in arrivals.rows_per_month(spark, out).collect()}
    want = {
        r.batch_month: (r.rows, r.files)
        for r in t.batches().groupBy("batch_month").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
        ).collect()
    }
    assert got == want
