"""Type conforming and CSV field reading on hand-built values, odd ones included."""

import datetime as dt
from decimal import Decimal

from keyfold.functions.conform import conform_trips, unfit_columns
from keyfold.schema import BATCH_SCHEMA, TRIP_COLUMNS
from keyfold.sources.csv import import_lines_strict, parse_lines_tolerant

HEADER = ",".join(TRIP_COLUMNS)


def _batch_row(fare):
    t0 = dt.datetime(2025, 1, 1)
    return (1, t0, t0, 1, 1.0, 1, "N", 1, 2, 1, fare, 0.0, 0.5, 0.0, 0.0, 1.0, 2.5, 0.0, 0.0, None, "2025-01", "f")


def test_doubles_round_half_up_and_overflow_to_null(spark):
    fares = [1.005, 2.675, -0.005, 12.120000000000001, 99999999.994, 123456789.5, float("nan"), None]
    df = spark.createDataFrame([_batch_row(f) for f in fares], BATCH_SCHEMA)
    got = [r.fare_amount for r in conform_trips(df).collect()]
    assert got == [
        Decimal("1.01"), Decimal("2.68"), Decimal("-0.01"), Decimal("12.12"),
        Decimal("99999999.99"), None, None, None,
    ]
    unfit = [r[0] for r in df.select(unfit_columns()).collect()]
    assert unfit == [[], [], [], [], [], ["fare_amount"], ["fare_amount"], []]


def test_conformed_types(spark):
    df = conform_trips(spark.createDataFrame([_batch_row(1.0)], BATCH_SCHEMA))
    types = dict(df.dtypes)
    assert types["VendorID"] == "bigint" and types["PULocationID"] == "bigint"
    assert types["RatecodeID"] == "decimal(10,2)" and types["tpep_pickup_datetime"] == "timestamp_ntz"
    assert df.columns == TRIP_COLUMNS


def _lines(spark, texts):
    return spark.createDataFrame(
        [("part-0.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


GOOD = "1,2024-10-31T16:04:26.000+05:30,2024-10-31T16:08:40.000+05:30,1,1.59,1,N,39,148,2,10.2,0.0,0.5,0.0,0.0,1.0,14.2,2.5,0.0,"


def test_strict_import_sets_aside_unreadable_lines(spark):
    # Made-up CSV lines for the test, each damaged in one way.
    texts = [
        HEADER,
        GOOD,
        "",
        "   ",
        GOOD.replace(",10.2,", ", 10.2 ,"),  # no-break space padding: readable
        GOOD.replace(",10.2,", ",abc,"),
        GOOD.replace(",10.2,", ",NaN,"),
        GOOD.replace(",10.2,", ",1,5,"),  # a decimal comma splits the field
        GOOD[:40],
        GOOD.replace("2024-10-31T16:04:26.000+05:30", "2024-10-31"),
        GOOD + ",extra",
    ]
    imported = import_lines_strict(_lines(spark, texts))
    rows = {r.line_no: r for r in imported.rows.collect()}
    assert sorted(rows) == [2, 5]
    assert rows[2].tpep_pickup_datetime == dt.datetime(2024, 10, 31, 16, 4, 26)
    assert rows[5].fare_amount == Decimal("10.20")
    assert rows[2].cbd_congestion_fee is None
    rejected = sorted(r.line_no for r in imported.rejected.collect())
    assert rejected == [6, 7, 8, 9, 10, 11]


def test_tolerant_scan_keeps_every_data_line(spark):
    texts = [HEADER, GOOD, "", GOOD.replace(",10.2,", ",abc,"), GOOD[:40], GOOD + ",extra"]
    rows = parse_lines_tolerant(_lines(spark, texts)).collect()
    assert len(rows) == 4
    assert rows[1].fare_amount is None and rows[1].VendorID == 1
    assert rows[2].DOLocationID is None
    assert rows[3].fare_amount == Decimal("10.20")


def test_line_numbers_survive_split_files(spark):
    from keyfold.sources.csv import read_numbered_lines
    from keyfold.sources.workspace import new_work_folder

    folder = new_work_folder(spark, "test-numbered").replace("file:", "")
    import os

    os.makedirs(folder)
    # Made-up files: blank lines, long and short lines, no final line break in one.
    texts = {
        "a.csv": [HEADER] + [f"{i}," + "x" * (i % 97) for i in range(1, 3000)] + ["", "last"],
        "b.csv": [HEADER, "", "1,2", ""],
    }
    for name, lines in texts.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(lines) + ("\n" if name == "a.csv" else ""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_numbered_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
    if want[("b.csv", 4)] == "":
        del want[("b.csv", 4)]  # text after the last line break is not a line
    assert got == want
