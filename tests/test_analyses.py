"""Jobs across deliveries, against their DuckDB statements and on small made-up trips."""

import datetime as dt
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyfold.operators.activity import daily_peaks
from keyfold.operators.corrections import CANCELLED, corrected_keys, mark_reversed
from keyfold.operators.history import trip_history
from keyfold.plans import analyses, reports
from keyfold.plans.common import conformed_batch, target_trips
from keyfold.plans.loads import rebuild_from_history
from keyfold.operators.merge import merge_scd1
from keyfold.plans.revenue import DailyRevenue, daily_revenue
from keyfold.schema import KEY_COLUMNS, MONEY_COLUMNS, TRIP_COLUMNS
from keyfold.sources.tables import TripTables
from keyfold.sources.workspace import new_work_folder
from tests.oracle import assert_same_bag

STATED = {
    "history": (analyses.build_trip_history_job, analyses.BUILD_TRIP_HISTORY_SQL),
    "revenue": (analyses.refresh_daily_revenue_job, analyses.REFRESH_DAILY_REVENUE_SQL),
    "peaks": (analyses.peak_trips_in_progress_job, analyses.PEAK_TRIPS_IN_PROGRESS_SQL),
    "corrected keys": (analyses.find_corrected_keys_job, analyses.FIND_CORRECTED_KEYS_SQL),
    "settled": (analyses.settle_reversed_charges_job, analyses.SETTLE_REVERSED_CHARGES_SQL),
    "profile": (analyses.profile_deliveries_job, analyses.PROFILE_DELIVERIES_SQL),
    "shareable": (analyses.count_shareable_trips_job, analyses.COUNT_SHAREABLE_TRIPS_SQL),
    "published": (analyses.publish_private_trip_counts_job, analyses.PUBLISH_PRIVATE_TRIP_COUNTS_SQL),
    "restated": (analyses.restate_monthly_revenue_job, analyses.RESTATE_MONTHLY_REVENUE_SQL),
    "withdrawn": (analyses.withdraw_delivery_job, analyses.WITHDRAW_DELIVERY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATED)
def test_jobs_return_what_is_stated(spark, data_dir, name, scale):
    job, sql = STATED[name]
    assert_same_bag(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql)


def _bag(df, columns=TRIP_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_versions_are_the_table_after_all_loads(spark, data_dir, scale):
    t = TripTables(spark, f"{data_dir}/{scale}")
    history = analyses.build_trip_history_job(spark, t.root)
    loaded = merge_scd1(target_trips(t), rebuild_from_history(t.batches()))
    assert _bag(history.where("valid_to IS NULL")) == _bag(loaded)


def test_a_version_starts_only_where_the_rows_change(spark):
    # Made-up deliveries of one trip: the same two rows in another order, then one copy less.
    target = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b")], "k int, v string")
    rows = [(1, "b", "02"), (1, "a", "02"), (1, "b", "02"), (1, "a", "03"), (1, "b", "03"), (None, "x", "03")]
    batches = spark.createDataFrame(rows, "k int, v string, m string")
    got = trip_history(target, batches, "m", ["k"], ["k", "v"])
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, "a", 1, None, "03"), (1, "b", 1, None, "03"), (1, "b", 1, None, "03"),
        (1, "a", 2, "03", None), (1, "b", 2, "03", None), (None, "x", 1, "03", None),
    ])


def test_refreshing_renews_only_the_days_of_the_load(spark, data_dir):
    t = TripTables(spark, f"{data_dir}/sf0.001")
    store = DailyRevenue(new_work_folder(spark, "test-daily-revenue"))
    store.write_all(target_trips(t), t.zones())

    def files():
        rows = store.table.read(spark).select("pickup_day", F.input_file_name()).distinct().collect()
        return dict(map(tuple, rows))

    before, batch = files(), conformed_batch(t, "2025-01")
    store.refresh(target_trips(t), batch, t.zones())
    after = files()
    days = {str(r[0]) for r in batch.select(F.to_date("tpep_pickup_datetime")).distinct().collect()}
    assert set(before) - days
    for day, file in after.items():
        assert (before.get(day) == file) == (day not in days)
    fresh = daily_revenue(merge_scd1(target_trips(t), batch), t.zones())
    assert _bag(store.read(spark), fresh.columns) == _bag(fresh, fresh.columns)


def test_peaks_equal_a_count_minute_by_minute(spark):
    # Made-up trips on whole minutes, some past midnight and one over two nights.
    day = dt.datetime(2025, 3, 1)
    at = [(5, 9), (6, 7), (9, 12), (1430, 1450), (1435, 1440), (1439, 4400), (1440, 1445), (2000, 2000), (2100, 2050), (2900, 2901)]
    trips = [(day + dt.timedelta(minutes=a), day + dt.timedelta(minutes=b)) for a, b in at]
    frame = spark.createDataFrame([*trips, (day, None), (None, day)], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    want = []
    real = [(a, b) for a, b in at if b > a]
    for d in sorted({a // 1440 for a, _ in real}):
        under_way = [(-sum(a <= m < b for a, b in real), m) for m in range(d * 1440, (d + 1) * 1440)]
        n, m = min(under_way)
        want.append(((day + dt.timedelta(days=d)).date(), sum(a // 1440 == d for a, _ in real), -n, day + dt.timedelta(minutes=m)))
    assert sorted(map(tuple, daily_peaks(frame).collect())) == want


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_settling_twice_changes_nothing(spark, data_dir):
    aside = new_work_folder(spark, "test-cancelled")
    settled = analyses.settle_reversed_charges_job(spark, f"{data_dir}/odd", aside)
    assert spark.read.parquet(aside).count() > 0
    assert mark_reversed(settled).where(CANCELLED).count() == 0


def test_only_exact_opposites_cancel(spark):
    # Made-up charges: key, text, two amounts.
    rows = [(1, "a", 5, None), (1, "b", -5, None), (1, "c", -5, 0), (2, "a", 5, 1), (2, "a", -5, 1), (3, "a", 0, None),
            (None, "a", 0, 2), (None, "b", 0, -2), (4, "a", None, None)]
    frame = spark.createDataFrame(rows, "k int, t string, m int, n int").selectExpr("k", "t", "cast(m as decimal(10,2)) m", "cast(n as decimal(10,2)) n")
    got = mark_reversed(frame, ["k"], ["m", "n"]).where(CANCELLED).collect()
    assert {(r.k, r.t, r.m) for r in got} == {(1, "a", Decimal(5)), (1, "b", Decimal(-5)), (None, "a", Decimal(0)), (None, "b", Decimal(0))}


def test_few_reversals_leave_the_other_rows_in_place(spark):
    # Made-up charges, one of them reversed.
    frame = spark.createDataFrame([(1, 5), (1, -5), (2, 7)], "k int, m int").selectExpr("k", "cast(m as decimal(10,2)) m")
    assert "hashpartitioning" not in _plan(mark_reversed(frame, ["k"], ["m"]))


def test_trips_are_priced_where_they_are(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert "SortMergeJoin" not in _plan(analyses.estimate_fares_job(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set(limit, before)


def test_wide_fingerprints_are_counted_as_bytes(spark, data_dir):
    checked = reports.wide_key_fingerprint_job(spark, f"{data_dir}/sf0.001")
    assert "unhex" in checked._jdf.queryExecution().optimizedPlan().toString()


def test_corrected_keys_differ_in_one_part(spark):
    # Made-up keys of three parts.
    target = spark.createDataFrame([(1, 2, 3), (1, 2, None), (7, 7, 7)], "a int, b int, c int")
    batch = spark.createDataFrame([("m", 1, 2, 4), ("m", 1, 2, 4), ("m", 1, 2, 3), ("m", None, 2, 3), ("m", 7, None, None)], "d string, a int, b int, c int")
    got = Counter(map(tuple, corrected_keys(batch, target, "d", ["a", "b", "c"]).collect()))
    assert got == Counter([("m", 1, 2, 4, "c", 1, 2, 3), ("m", 1, 2, 4, "c", 1, 2, None), ("m", None, 2, 3, "a", 1, 2, 3)])


def test_lookups_of_corrected_keys_are_never_broadcast(spark, data_dir):
    plan = _plan(analyses.find_corrected_keys_job(spark, f"{data_dir}/sf0.001"))
    pairing = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert pairing and all("SortMergeJoin" in line for line in pairing)


def test_expected_fares_are_close_and_ignore_money(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = analyses.estimate_fares_job(spark, root).collect()
    assert len(scored) == TripTables(spark, root).batches().where("batch_month = '2025-03'").count()
    errors = [
        abs(r.deviation) / r.fare_amount for r in scored
        if r.fare_amount and r.fare_amount > 0 and r.trip_distance and 0.1 <= r.trip_distance <= 100
        and r.tpep_dropoff_datetime and 60 <= (r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds() <= 10800
    ]
    assert statistics.median(errors) <= 0.15
    changed = new_work_folder(spark, "test-other-money")
    batches = TripTables(spark, root).batches()
    other = {m: F.when(F.col("batch_month") == "2025-03", F.lit(float("nan"))).otherwise(F.col(m)) for m in MONEY_COLUMNS}
    batches.withColumns(other).write.parquet(f"{changed}/trip_batch.parquet")
    columns = [*KEY_COLUMNS, "trip_distance", "expected_fare"]
    again = analyses.estimate_fares_job(spark, changed)
    assert Counter(tuple(r[c] for c in columns) for r in scored) == _bag(again, columns)


def test_expected_fares_are_always_finite(spark, data_dir):
    odd = analyses.estimate_fares_job(spark, f"{data_dir}/odd")
    first = analyses.estimate_fares_job(spark, f"{data_dir}/sf0.001", "2024-12")  # nothing to learn from
    for scored in (odd, first):
        assert scored.count() > 0
        assert scored.where("expected_fare IS NULL OR isnan(expected_fare) OR abs(expected_fare) > 1e6").count() == 0
