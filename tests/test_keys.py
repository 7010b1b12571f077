"""Key text and fingerprints on hand-built keys with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from keyfold.functions.keys import key_hash, key_sample_point, key_text, sample_key_text, wide_key_fingerprint

KEY_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int"
)


def _keys(spark, rows):
    return spark.createDataFrame(rows, KEY_SCHEMA)


def test_hash_check_value(spark):
    assert spark.range(1).select(F.hash(F.lit("01511661998-05-05 00:00:00"))).first()[0] == -734693460


def test_known_fingerprints(spark):
    t = dt.datetime
    df = _keys(
        spark,
        [
            (1, t(2025, 1, 1, 0, 18, 38), t(2025, 1, 1, 0, 26, 59), 229, 237),
            (2, t(2025, 1, 1, 0, 14, 27), t(2025, 1, 1, 0, 20, 1), 244, 244),
            (2, t(2025, 1, 1, 0, 1, 41), t(2025, 1, 1, 0, 7, 14), 79, 107),
        ],
    )
    got = [r[0] for r in df.select(key_hash()).collect()]
    assert got == [-1958250202, 2100504018, -883693173]
    text = df.select(key_text()).first()[0]
    assert text == "12025-01-01 00:18:382025-01-01 00:26:59229237"


def test_null_part_gives_null_text_and_42(spark):
    df = _keys(spark, [(None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), 1, 2)])
    row = df.select(key_text().alias("t"), key_hash().alias("h")).first()
    assert row.t is None and row.h == 42


def test_fraction_printed_only_when_not_zero(spark):
    t = dt.datetime
    df = _keys(spark, [(1, t(2025, 1, 1, 0, 0, 0, 500000), t(2025, 1, 1, 0, 0, 1), 1, 2)])
    assert df.select(key_text()).first()[0] == "12025-01-01 00:00:00.52025-01-01 00:00:0112"


def test_wide_fingerprint_tells_apart_what_32_bits_cannot(spark):
    t = dt.datetime(2025, 1, 1)
    df = _keys(
        spark,
        [
            (1, t, t, 1, 23),
            (1, t, t, 12, 3),
            (1, t, t, 1, None),
            (1, t, t, None, 1),
            (None, t, t, None, None),
        ],
    )
    rows = df.select(key_text().alias("t"), wide_key_fingerprint().alias("w")).collect()
    assert rows[0].t == rows[1].t  # the undelimited text confuses them
    assert len({r.w for r in rows}) == 5
    assert all(len(r.w) == 64 for r in rows)


def test_sample_point_depends_on_key_only(spark):
    t = dt.datetime(2025, 1, 1)
    df = _keys(spark, [(1, t, t, None, 3)])
    row = df.select(sample_key_text().alias("s"), key_sample_point().alias("p")).first()
    assert row.s == "1|2025-01-01 00:00:00|2025-01-01 00:00:00||3"
    import hashlib

    assert row.p == int(hashlib.md5(row.s.encode()).hexdigest()[:8], 16)
