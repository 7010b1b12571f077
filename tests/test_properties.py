"""Laws of the merges on generated small tables with nullable, repeated keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.operators.changes import classify_changes, snapshot_diff
from keyfold.operators.merge import merge_keep_existing, merge_scd1

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None]))
TABLE = st.lists(ROW, max_size=8)
SCHEMA = "k int, v string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(target=TABLE, batch=TABLE)
def test_type1_laws(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = merge_scd1(t, b, ["k"])
    got = _bag(once)
    # Every batch row stays; unmatched target rows stay; nothing else.
    batch_keys = {k for k, _ in batch}
    assert got == Counter(batch) + Counter(r for r in target if r[0] not in batch_keys)
    # Loading the same batch again changes nothing.
    assert _bag(merge_scd1(once, b, ["k"])) == got
    # Output keys are the union of input keys.
    assert {k for k, _ in got} == {k for k, _ in target} | batch_keys


@SETTINGS
@given(target=TABLE, batch=TABLE)
def test_insert_only_laws(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = _bag(merge_keep_existing(t, b, ["k"]))
    assert once - Counter(target) == Counter(r for r in batch if r[0] not in {k for k, _ in target})
    assert not (Counter(target) - once)


@SETTINGS
@given(target=TABLE, batch=TABLE)
def test_diff_and_classes_agree_with_the_merge(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    after = Counter(tuple(r) for r in merge_scd1(t, b, ["k"]).collect())
    before = Counter(target)
    diff = {(r.k, r.v): (r.change, r.copies) for r in snapshot_diff(t, b, ["k"], ["k", "v"]).collect()}
    for row in set(after) | set(before):
        delta = after[row] - before[row]
        if delta == 0:
            assert row not in diff
        else:
            assert diff[row] == ("added" if delta > 0 else "removed", abs(delta))
    classes = {r.k: r.change for r in classify_changes(t, b, ["k"], ["k", "v"]).collect()}
    for k, change in classes.items():
        t_rows = Counter(r for r in target if r[0] == k)
        b_rows = Counter(r for r in batch if r[0] == k)
        want = "insert" if not t_rows else "retain" if not b_rows else "unchanged" if t_rows == b_rows else "update"
        assert change == want
