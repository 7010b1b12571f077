"""The merge policies on a truth table of hand-built rows: updates, duplicate keys,
keys on one side only and null keys."""

from collections import Counter

import pytest

from keyfold.operators.joins import full_outer_pairs, rows_per_match, rows_with_key, rows_without_key
from keyfold.operators.merge import (
    DuplicateKeyError,
    merge,
    merge_distinct_rows,
    merge_fingerprint_parity,
    merge_keep_existing,
    merge_scd1,
    merge_strict,
)

TARGET = [(1, "a"), (2, "b"), (3, "c"), (4, "d1"), (4, "d2"), (None, "n")]
BATCH = [(2, "B"), (3, "c"), (4, "D1"), (4, "D2"), (5, "E"), (None, "N")]


@pytest.fixture()
def pair(spark):
    schema = "k int, v string"
    return spark.createDataFrame(TARGET, schema), spark.createDataFrame(BATCH, schema)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_type1_incoming_rows_win(pair):
    t, b = pair
    out = _bag(merge_scd1(t, b, ["k"]))
    assert out == Counter([(1, "a"), (2, "B"), (3, "c"), (4, "D1"), (4, "D2"), (5, "E"), (None, "N")])


def test_insert_only_existing_rows_win(pair):
    t, b = pair
    out = _bag(merge_keep_existing(t, b, ["k"]))
    assert out == Counter([(1, "a"), (2, "b"), (3, "c"), (4, "d1"), (4, "d2"), (5, "E"), (None, "n")])


def test_merge_dispatch(pair):
    t, b = pair
    assert _bag(merge(t, b, ["k"], "overwrite")) == _bag(merge_scd1(t, b, ["k"]))
    assert _bag(merge(t, b, ["k"], "keep")) == _bag(merge_keep_existing(t, b, ["k"]))
    with pytest.raises(ValueError):
        merge(t, b, ["k"], "replace")


def test_fingerprint_parity_multiplies(spark):
    schema = (
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "PULocationID int, DOLocationID int, v string"
    )
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame(
        [(1, t0, t0, 1, 23, "x"), (4, t0, t0, 4, 4, "d1"), (4, t0, t0, 4, 4, "d2"), (None, t0, t0, 1, 1, "n")],
        schema,
    )
    batch = spark.createDataFrame(
        [(1, t0, t0, 12, 3, "y"), (4, t0, t0, 4, 4, "D1"), (4, t0, t0, 4, 4, "D2"), (7, t0, t0, None, 2, "m")],
        schema,
    )
    out = Counter(r.v for r in merge_fingerprint_parity(target, batch).collect())
    # (1, 23) and (12, 3) share a fingerprint; both null-part keys hash to 42.
    assert out == Counter({"x": 1, "d1": 2, "d2": 2, "n": 1})


def test_distinct_rows_keeps_differing_rows(spark):
    schema = "k int, v int"
    t = spark.createDataFrame([(1, 5), (1, 5), (2, 1)], schema)
    b = spark.createDataFrame([(2, 10), (2, -10), (2, 10)], schema)
    assert _bag(merge_distinct_rows(t, b, ["k"])) == Counter([(1, 5), (2, 10), (2, -10)])


def test_strict_merge_refuses_duplicate_keys(spark):
    import datetime as dt

    from keyfold.functions.conform import conform_trips
    from keyfold.schema import BATCH_SCHEMA

    t0 = dt.datetime(2025, 1, 1)
    row = (1, t0, t0, 1, 1.0, 1, "N", 1, 2, 1, 1.0, 0.0, 0.5, 0.0, 0.0, 1.0, 2.5, 0.0, 0.0, None, "2025-01", "f")
    batch = conform_trips(spark.createDataFrame([row, row], BATCH_SCHEMA))
    with pytest.raises(DuplicateKeyError) as refused:
        merge_strict(batch.limit(0), batch)
    report = refused.value.report.collect()
    assert [(r.rows, r.distinct_rows) for r in report] == [(2, 1)]
    assert merge_strict(batch.limit(0), batch.limit(1)).count() == 1


def test_join_relations(pair):
    t, b = pair
    assert _bag(rows_without_key(t, b, ["k"])) == Counter([(1, "a")])
    assert _bag(rows_without_key(b, t, ["k"])) == Counter([(5, "E")])
    assert _bag(rows_with_key(t, b, ["k"])) == Counter([(2, "b"), (3, "c"), (4, "d1"), (4, "d2"), (None, "n")])
    matched = _bag(rows_per_match(t, b, ["k"]))
    assert matched == Counter({(2, "b"): 1, (3, "c"): 1, (4, "d1"): 2, (4, "d2"): 2, (None, "n"): 1})
    projected = _bag(rows_per_match(t, b, ["k"], keep_unmatched=True))
    assert projected == matched + Counter([(1, "a")])


def test_full_outer_pairs(pair):
    t, b = pair
    out = _bag(full_outer_pairs(t, b, {"tv": "v"}, {"bv": "v"}, ["k"]))
    assert sum(out.values()) == 1 + 1 + 1 + 4 + 1 + 1
    assert out[(4, "d1", "D2")] == 1 and out[(1, "a", None)] == 1 and out[(5, None, "E")] == 1
    assert out[(None, "n", "N")] == 1


def test_empty_batch_is_identity(pair):
    t, b = pair
    assert _bag(merge_scd1(t, b.limit(0), ["k"])) == _bag(t)
    assert _bag(merge_keep_existing(t, b.limit(0), ["k"])) == _bag(t)


def test_duplicate_policies(spark):
    schema = "k int, v int, seq int"
    t = spark.createDataFrame([(1, 0, 0), (2, 0, 0)], schema)
    b = spark.createDataFrame([(1, 5, 1), (1, 7, 2), (1, 6, 2), (3, 1, 1), (None, 1, 1), (None, 2, 1)], schema)
    latest = _bag(merge(t, b, ["k"], duplicates="latest", order_by=["seq"]))
    assert latest == Counter([(1, 7, 2), (2, 0, 0), (3, 1, 1), (None, 2, 1)])
    assert _bag(merge(t, b, ["k"])) == Counter([(1, 5, 1), (1, 7, 2), (1, 6, 2), (2, 0, 0), (3, 1, 1), (None, 1, 1), (None, 2, 1)])
    with pytest.raises(DuplicateKeyError):
        merge(t, b, ["k"], duplicates="fail")
    with pytest.raises(ValueError):
        merge(t, b, ["k"], duplicates="latest")
