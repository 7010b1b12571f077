"""The CSV readers and their DuckDB statement agree on generated lines mixing readable,
padded, empty and unreadable fields (made-up values for the test)."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.plans.load_jobs import csv_fields_sql
from keyfold.schema import TRIP_COLUMNS
from keyfold.sources.csv import import_lines_strict, parse_lines_tolerant
from tests.oracle import bag

FIELDS = [
    "", " ", "1", " 2 ", "\xa012.5", "007", "-3.25", "1.005", "12.120000000000001", "abc", "NaN",
    "N", "Y", "2024-10-31T16:04:26.000+05:30", "2024-10-31 16:04:26", "2024-10-31", "2024-02-30T01:00:00",
    "123456789.5", "+4", ".5", "1e3",
]
LINE = st.lists(st.sampled_from(FIELDS), min_size=18, max_size=22).map(lambda f: ",".join(f))
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _duck(rows, strict):
    con = duckdb.connect()
    con.execute("CREATE TABLE lines (file_name VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO lines VALUES (?, ?, ?)", rows)
    return con.execute(csv_fields_sql("lines", strict)).fetchall()


@SETTINGS
@given(lines=st.lists(LINE, min_size=1, max_size=12))
def test_readers_agree_with_statement(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate([",".join(TRIP_COLUMNS), *lines])]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    strict = import_lines_strict(df).rows
    assert bag(tuple(r) for r in strict.collect()) == bag(_duck(rows, True))
    tolerant = parse_lines_tolerant(df)
    assert bag(tuple(r) for r in tolerant.collect()) == bag(_duck(rows, False))
