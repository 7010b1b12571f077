"""Physical plans: filters reach the Parquet scan, scans read only needed columns, the
default merge joins once, no Python runs on the executors, month reads prune folders."""

import pytest

from keyfold.operators.merge import merge_fingerprint_parity, merge_scd1
from keyfold.plans import analyses, load_jobs, reports
from keyfold.plans.common import DEFAULT_LOAD_TS, conformed_batch, target_trips
from keyfold.plans.loads import load_period_by_month
from keyfold.plans.revenue import restated_revenue
from keyfold.plans.targets import PeriodTarget
from keyfold.sources.tables import TripTables
from keyfold.sources.versions import read_version
from keyfold.sources.workspace import list_children, new_work_folder
from keyfold.streaming.arrivals import with_delivery


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [
        reports.classify_changes_job,
        reports.redelivered_file_check_job,
        reports.enrich_trip_zones_job,
        load_jobs.rebuild_target_from_history_job,
    ],
)
def test_no_python_on_executors(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_scans_read_only_needed_columns(spark, root):
    plan = _plan(reports.late_trip_report_job(spark, root))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,batch_month:string>" in plan


def test_reading_one_month_touches_one_folder(spark, root):
    store = PeriodTarget(new_work_folder(spark, "test-export"))
    store.write_all(TripTables(spark, root).target())
    one = store.read(spark).where("pickup_period = '2024-11'")
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(pickup_period" in plan
    assert "(pickup_period#" in plan and "= 2024-11)]" in plan
    assert one.count() == store.read(spark).where("pickup_period = '2024-11'").count()


def test_zone_lookup_is_broadcast(spark, root):
    plan = _plan(reports.enrich_trip_zones_job(spark, root))
    assert "BroadcastHashJoin" in plan


def test_delivery_times_are_looked_up_without_a_shuffle(spark, root):
    t = TripTables(spark, root)
    assert "hashpartitioning" not in _plan(with_delivery(t.batches(), t.manifest().hint("merge")))


def test_a_monthly_load_writes_rows_where_they_are(spark, root):
    t = TripTables(spark, root)
    store = PeriodTarget(new_work_folder(spark, "test-in-place"))
    store.write_all(t.target())
    store.upsert(t.target().repartition(5))
    load = read_version(spark, store.path).parts["pickup_period=2024-11"]
    folder = f"{store.path}/_loads/{load}/pickup_period=2024-11"
    assert len([n for n in list_children(spark, folder) if n.startswith("part-")]) == 5


def test_restated_revenue_shuffles_no_whole_rows(spark, root):
    t = TripTables(spark, root)
    store = PeriodTarget(new_work_folder(spark, "test-narrow"))
    store.write_all(t.target())
    load_period_by_month(t.batches(), "2025-01", store, DEFAULT_LOAD_TS)
    plan = _plan(restated_revenue(spark, store, {"2025-01": 2}))
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "passenger_count" in line]


def test_history_and_monthly_summary_shuffle_rows_once_by_value(spark, root):
    history, summary = _plan(analyses.build_trip_history_job(spark, root)), _plan(reports.monthly_change_summary_job(spark, root))
    # The history's plan shows the counted rows on both sides of its join; they are made once.
    assert history.count("hashpartitioning") == 3
    assert summary.count("hashpartitioning") == 3


def test_chains_of_trips_are_not_held_in_memory(spark, root):
    plan = _plan(analyses.count_shareable_trips_job(spark, root))
    # Two for each: distinct trips, trips per pickup time, totals per route.
    assert plan.count("HashAggregate") == 6


def test_rows_repeated_often_are_dealt_out_evenly(spark, root):
    t = TripTables(spark, root)
    target, batch = target_trips(t), conformed_batch(t)
    often = merge_fingerprint_parity(target, batch, many=2)
    assert "RoundRobinPartitioning" in _plan(often)
    seldom = merge_fingerprint_parity(target, batch, many=10**9)
    assert often.exceptAll(seldom).count() == seldom.exceptAll(often).count() == 0


def test_a_merge_shuffles_the_batch_keys_once(spark, root):
    t = TripTables(spark, root)
    plan = _plan(merge_scd1(target_trips(t).hint("merge"), conformed_batch(t)))
    assert "SortMergeJoin" in plan and plan.count("hashpartitioning") == 2
