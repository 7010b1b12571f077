"""Jobs without a SQL statement, checked against plain-Python versions, exact round
trips or their allowed error."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from keyfold.plans import reports
from keyfold.schema import KEY_COLUMNS, TRIP_COLUMNS
from tests.bruteforce import key_hash, murmur3_spark


def _rows(path, sql):
    return duckdb.connect().execute(sql.replace(" FROM T", f" FROM read_parquet('{path}')")).fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_murmur3_check_values():
    assert murmur3_spark(b"01511661998-05-05 00:00:00") == -734693460
    assert murmur3_spark(b"") == 142593372


def test_add_key_hash_row_by_row(spark, root):
    got = Counter(
        (tuple(r[:5]), r[5])
        for r in reports.add_key_hash_job(spark, root).select(*KEY_COLUMNS, "key_hash").collect()
    )
    keys = _rows(f"{root}/trip_batch.parquet", f"SELECT {', '.join(KEY_COLUMNS)} FROM T")
    want = Counter((tuple(k), key_hash(k)) for k in keys)
    assert got == want


def test_line_hash_row_by_row(spark, root):
    got = {(r.file_name, r.line_no): r.line_hash for r in reports.hash_murmur3_job(spark, root).collect()}
    lines = _rows(f"{root}/target_csv_lines.parquet", "SELECT file_name, line_no, line FROM T")
    assert got == {(f, n): murmur3_spark(line.encode("utf-8")) for f, n, line in lines}


def test_concat_key_text(spark, root):
    from tests.bruteforce import spark_text

    got = Counter(r.key_text for r in reports.concat_key_job(spark, root).collect())
    keys = _rows(f"{root}/trip_batch.parquet", f"SELECT {', '.join(KEY_COLUMNS)} FROM T")
    want = Counter(
        None if any(spark_text(p) is None for p in k) else "".join(spark_text(p) for p in k) for k in keys
    )
    assert got == want


def test_key_collisions(spark, root):
    got = {r.key_hash: r.distinct_keys for r in reports.key_collision_report_job(spark, root).collect()}
    keys = set(_rows(f"{root}/trip_batch.parquet", f"SELECT DISTINCT {', '.join(KEY_COLUMNS)} FROM T"))
    keys |= set(_rows(f"{root}/trip_target.parquet", f"SELECT DISTINCT {', '.join(KEY_COLUMNS)} FROM T"))
    per_hash = Counter(key_hash(k) for k in {tuple(int(p) if isinstance(p, int) else p for p in k) for k in keys})
    assert got == {h: n for h, n in per_hash.items() if n >= 2}


def test_bernoulli_sample_within_allowed_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    batch = reports.scan_month_job(spark, root, "2025-01")
    n = batch.count()
    for f in (0.0001, 0.05):
        sample = reports.sample_rows_job(spark, root, fraction=f)
        rows = Counter(tuple(r) for r in sample.collect())
        assert abs(sum(rows.values()) - f * n) <= 4 * math.sqrt(f * n) + 2
        source = Counter(tuple(r) for r in batch.collect())
        assert all(source[r] >= c for r, c in rows.items())


def test_approximations_within_allowed_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    path = f"{root}/trip_batch.parquet"
    exact = dict(_rows(path, f"SELECT batch_month, count(*) FROM (SELECT DISTINCT batch_month, {', '.join(KEY_COLUMNS)} FROM T) GROUP BY 1"))
    for r in reports.approx_distinct_keys_job(spark, root).collect():
        assert abs(r.approx_keys - exact[r.batch_month]) <= 0.05 * exact[r.batch_month]
    totals = defaultdict(list)
    for month, total in _rows(path, "SELECT batch_month, total_amount FROM T WHERE total_amount IS NOT NULL"):
        totals[month].append(total)
    for r in reports.approx_fare_quantiles_job(spark, root).collect():
        values = sorted(totals[r.batch_month])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_redelivered_files(spark, root):
    got = {r.file_name: (r.rows, r.same_as) for r in reports.redelivered_file_check_job(spark, root).collect()}
    bags = defaultdict(Counter)
    for row in _rows(f"{root}/trip_batch.parquet", f"SELECT source_file, {', '.join(TRIP_COLUMNS)} FROM T"):
        bags[row[0]][row[1:]] += 1
    files = _rows(f"{root}/batch_files.parquet", "SELECT file_name, batch_month, delivered_at FROM T")
    want = {}
    for name, month, at in files:
        earlier = sorted(
            (a, n) for n, m, a in files if m == month and (a, n) < (at, name) and bags[n] == bags[name]
        )
        want[name] = (sum(bags[name].values()), earlier[0][1] if earlier else None)
    assert got == want


def test_redelivered_files_with_equal_hash_sums(spark, monkeypatch):
    from keyfold.operators import manifest

    # Made-up deliveries.  A constant in place of the row hash lets every file of one size
    # look alike, so that only the comparison of rows can tell them apart.
    constant = F.lit(7)
    monkeypatch.setattr(manifest.F, "xxhash64", lambda *columns: constant)
    monkeypatch.setattr(manifest.F, "hash", lambda *columns: constant)
    contents = {"a": [1, 1, 2], "b": [1, 2, 2], "c": [2, 1, 1], "d": [2, 2, 1], "e": [3, 3, 3], "f": [1, 2], "g": [], "h": []}
    rows = spark.createDataFrame([(name, v) for name, values in contents.items() for v in values], "source_file string, v int")
    times = spark.createDataFrame([(name, "2025-01", i) for i, name in enumerate(contents)], "file_name string, batch_month string, at int")
    files = times.select("file_name", "batch_month", F.timestamp_seconds("at").alias("delivered_at"))
    got = {r.file_name: r.same_as for r in manifest.redelivered_files(rows, files, ["v"]).collect()}
    assert got == {"a": None, "b": None, "c": "a", "d": "b", "e": None, "f": None, "g": None, "h": "g"}
