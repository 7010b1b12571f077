"""Shared rides, published counts, demand, withdrawn deliveries and growing columns."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyfold.operators.columns import merge_growing
from keyfold.operators.publishing import private_counts
from keyfold.operators.sharing import shareable_pairs
from keyfold.plans import analyses
from keyfold.plans.common import DEFAULT_LOAD_TS
from keyfold.plans.loads import load_period_by_month, withdraw_period
from keyfold.plans.revenue import restated_revenue
from keyfold.plans.targets import GrowingTarget, PeriodTarget, split_by_months
from keyfold.schema import TARGET_SCHEMA, TRIP_COLUMNS
from keyfold.sinks.partitioned import values_of
from keyfold.sources.tables import TripTables
from keyfold.sources.versions import read_version
from keyfold.sources.workspace import new_work_folder

DAY = dt.datetime(2025, 3, 1)
TRIP = "PULocationID bigint, DOLocationID bigint, tpep_pickup_datetime timestamp_ntz"


def _bag(df, columns=TRIP_COLUMNS):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _most_pairs(minutes, apart):
    """The most pairs by trying, for the first trip, to leave it alone or pair it with any other."""
    if len(minutes) < 2:
        return 0
    first, rest = minutes[0], minutes[1:]
    paired = [1 + _most_pairs(rest[:i] + rest[i + 1 :], apart) for i, m in enumerate(rest) if abs(m - first) <= apart]
    return max([_most_pairs(rest, apart), *paired])


def test_shareable_pairs_equal_trying_all(spark):
    # Made-up trips around two midnights; every route is small enough to try all pairings.
    rng = random.Random(5)
    routes = {(r, 7): [rng.choice([1425, 2865]) + rng.randrange(30) for _ in range(rng.randrange(1, 9))] for r in range(1, 30)}
    trips = [(*route, DAY + dt.timedelta(minutes=m)) for route, at in routes.items() for m in at]
    odd = [(1, 264, DAY), (265, 7, DAY), (None, 7, DAY), (1, None, DAY), (1, 7, None)]
    for apart in (0, 5):
        got = shareable_pairs(spark.createDataFrame(trips + odd, TRIP), apart).collect()
        assert {tuple(r) for r in got} == {(*route, len(at), _most_pairs(at, apart)) for route, at in routes.items()}


def test_published_groups_are_never_small(spark):
    # Made-up trips: 3 at one hour and 2 at another make a day of 5; 4 and 1 meet by borough.
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID bigint, Borough string")
    at = {(1, 3): [9, 9, 9, 10, 10, *[20] * 6], (2, 3): [9] * 4, (2, 2): [8] * 4, (1, 9): [9] * 9, (1, 2): [9]}
    trips = [(*route, DAY + dt.timedelta(hours=h)) for route, hours in at.items() for h in hours]
    got = private_counts(spark.createDataFrame([*trips, (1, 3, None)], TRIP), zones)
    day = DAY.date()
    assert Counter(map(tuple, got.collect())) == Counter([
        (1, day, 20, 1, 3, "A", "B", 6), (2, day, None, 1, 3, "A", "B", 5), (3, day, None, None, None, "A", "A", 5),
    ])


def test_demand_is_close_and_learned_from_earlier_deliveries(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = TripTables(spark, root)
    rows = analyses.forecast_zone_demand_job(spark, root).collect()
    assert len({(r.LocationID, r.pickup_hour) for r in rows}) == len(rows) == t.zones().count() * 31 * 24
    came, expected = sum(r.trips for r in rows), sum(r.expected_trips for r in rows)
    assert abs(expected - came) <= 0.2 * came
    assert sum((r.trips - r.expected_trips) ** 2 for r in rows) <= came + 0.1 * sum(r.trips**2 for r in rows)
    other = new_work_folder(spark, "test-other-demand")  # the month itself never came
    t.batches().where("batch_month < '2025-03'").write.parquet(f"{other}/trip_batch.parquet")
    t.target().write.parquet(f"{other}/trip_target.parquet")
    t.zones().write.parquet(f"{other}/zones.parquet")
    again = analyses.forecast_zone_demand_job(spark, other).collect()
    assert {(r[0], r[1]): r[3] for r in again} == pytest.approx({(r[0], r[1]): r[3] for r in rows})
    assert sum(r.trips for r in again) == 0


def test_withdrawing_leaves_other_months_alone_and_can_be_repeated(spark, data_dir):
    t = TripTables(spark, f"{data_dir}/sf0.001")
    target = PeriodTarget(new_work_folder(spark, "test-withdrawn"))
    target.write_all(t.target())
    for month in ("2025-01", "2025-02"):
        load_period_by_month(t.batches(), month, target, DEFAULT_LOAD_TS)
    loaded = t.batches().where(F.col("batch_month").isin("2025-01", "2025-02"))
    before = read_version(spark, target.path)
    assert withdraw_period(loaded, "2025-02", target, DEFAULT_LOAD_TS).status == "withdrawn"
    after = read_version(spark, target.path)
    touched = values_of(loaded.where("batch_month = '2025-02'").selectExpr("date_format(tpep_pickup_datetime, 'yyyy-MM') m"), "m")
    same = {p for p, load in before.parts.items() if after.parts.get(p) == load}
    assert same == {p for p in before.parts if target.table.value_of(p) not in touched} != set()
    # As if only January had come; months that only February had are gone.
    assert _bag(target.read(spark)) == _bag(target.read(spark, 2))
    assert "pickup_period=2025-02" in before.parts and set(after.parts) == set(read_version(spark, target.path, 2).parts)
    withdraw_period(loaded, "2025-02", target, DEFAULT_LOAD_TS)
    assert _bag(target.read(spark)) == _bag(target.read(spark, 2))
    # With February gone, January can follow, and the table is the first one again.
    withdraw_period(loaded.where("batch_month = '2025-01'"), "2025-01", target, DEFAULT_LOAD_TS)
    assert _bag(target.read(spark)) == _bag(t.target())
    assert withdraw_period(loaded, "1999-01", target, DEFAULT_LOAD_TS).status == "missing"


def test_columns_grow_and_match_whatever_their_case(spark):
    # Made-up tables: the batch renames v, lacks w and brings a fee and a note.
    target = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (None, 3, "c")], "k int, V int, w string")
    batch = spark.createDataFrame([(2, "7", 1.005, "n"), (2, "x", None, None), (None, "8", 9e9, "m")], "K bigint, v string, Airport_Fee double, `a note` string")
    got = merge_growing(target, batch, ["k"])
    assert got.columns == ["k", "V", "w", "Airport_fee", "a note"]
    assert got.schema["Airport_fee"].dataType.simpleString() == "decimal(10,2)"
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("1", "1", "a", "None", "None"), ("2", "7", "None", "1.01", "n"),
        ("2", "None", "None", "None", "None"), ("None", "8", "None", "None", "m"),
    }


def test_a_growing_target_starts_from_nothing(spark, data_dir):
    batches = TripTables(spark, f"{data_dir}/sf0.001").batches()
    target = GrowingTarget(new_work_folder(spark, "test-growing"))
    first = batches.where("batch_month = '2025-01'").drop("batch_month", "source_file", "VendorID")
    target.upsert(first)
    assert target.read(spark).count() == first.count()
    target.upsert(batches.where("batch_month = '2025-02'"))
    assert set(target.read(spark).columns) == {*TRIP_COLUMNS, "batch_month", "source_file"}
    assert target.read(spark).where("VendorID IS NULL").count() >= first.count()


def test_only_rows_of_touched_months_meet_a_batch(spark):
    # Made-up trips: a missing pickup time is a month of its own.
    january, march = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 3, 1)
    rows = spark.createDataFrame([(1, january), (2, march), (3, None)], "k int, tpep_pickup_datetime timestamp_ntz")
    for batch, near in (({1}, {1}), ({2, 3}, {2, 3}), ({3}, {3}), (set(), set())):
        touched, others = split_by_months(rows, rows.where(F.col("k").isin(batch)))
        assert {r.k for r in touched.collect()} == near and {r.k for r in others.collect()} == {1, 2, 3} - near


def test_restated_revenue_tells_rows_of_a_key_apart(spark):
    # Made-up rows of one trip: a copy, and one whose amount stands in another column.
    target = PeriodTarget(new_work_folder(spark, "test-restated"))
    values = dict.fromkeys(TARGET_SCHEMA.names) | {"total_amount": Decimal(7)}
    one, other = (spark.createDataFrame([tuple((values | {c: Decimal(5)}).values())], TARGET_SCHEMA) for c in ("extra", "mta_tax"))
    target.write_all(one)
    target.upsert(one.unionByName(one).unionByName(other))
    row, = restated_revenue(spark, target, {"2025-01": 2}).collect()
    assert (row.trips, row.revenue, row.revenue_change) == (1, 14, 7)
