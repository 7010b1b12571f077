"""Defaults and the conformed inputs shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.conform import conform_trips
from keyfold.schema import DECIMAL_COLUMNS, INTEGER_COLUMNS, KEY_COLUMNS, TRIP_COLUMNS
from keyfold.sources.parquet import period_rows
from keyfold.sources.tables import TripTables

DEFAULT_PERIOD = "2025-01"
DEFAULT_LOAD_TS = datetime(2025, 2, 1, tzinfo=timezone.utc)


def tables(spark: SparkSession, root: str) -> TripTables:
    return TripTables(spark, root)


def batch_of(t: TripTables, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Raw rows of one delivery period, every file delivered for it."""
    return period_rows(t.batches(), period)


def conformed_batch(t: TripTables, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One period's batch in the target's 20 declared column types."""
    return conform_trips(batch_of(t, period))


def target_trips(t: TripTables) -> DataFrame:
    """The target's 20 trip columns."""
    return t.target().select(*TRIP_COLUMNS)


def load_instant(ts: datetime) -> F.Column:
    """A load stamp literal: one instant shared by every row and every action."""
    return F.lit(ts).cast("timestamp")


# SQL fragments for the statements kept beside the jobs: the batch conformed to the
# target's declared types (doubles rounded half up from their shortest text).
def _sql_conformed(column: str) -> str:
    if column in INTEGER_COLUMNS:
        return f"CAST({column} AS BIGINT) AS {column}"
    if column in DECIMAL_COLUMNS:
        return f"TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(10,2)) AS {column}"
    return column


SQL_TRIP_COLUMNS = ", ".join(TRIP_COLUMNS)
SQL_CONFORMED_COLUMNS = ", ".join(_sql_conformed(c) for c in TRIP_COLUMNS)
SQL_CONFORMED_BATCH = (
    f"SELECT {SQL_CONFORMED_COLUMNS} FROM trip_batch WHERE batch_month = '{DEFAULT_PERIOD}'"
)


def sql_key_match(left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in KEY_COLUMNS)


# Spark's 32-bit Murmur3 (seed 42) in DuckDB, for the statements of fingerprint jobs.
# Arithmetic runs on UBIGINT modulo 2**32; the text's UTF-8 bytes form little-endian
# words, and each byte after the last whole word is mixed as a word of its own.
_MOD = 4294967296


def _mulmod(x: str, c: int) -> str:
    return f"((({x}) * {c}) % {_MOD})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_MOD})"


def _mix(h: str, k: str) -> str:
    k1 = _mulmod(_rotl(_mulmod(k, 0xCC9E2D51), 15), 0x1B873593)
    return f"(({_rotl(f'xor({h}, {k1})', 13)} * 5 + {0xE6546B64}) % {_MOD})"


def sql_with_spark_hash(source: str, text: str, name: str) -> str:
    """DuckDB statement: every column of ``source`` plus ``name``, Spark's ``hash`` of
    the text expression ``text`` (42 when it is null)."""
    cp = "unicode(substr(_txt, i, 1))"
    utf8 = (
        f"CASE WHEN {cp} < 128 THEN [{cp}] WHEN {cp} < 2048 THEN [192 + ({cp} >> 6), 128 + ({cp} & 63)] "
        f"WHEN {cp} < 65536 THEN [224 + ({cp} >> 12), 128 + (({cp} >> 6) & 63), 128 + ({cp} & 63)] "
        f"ELSE [240 + ({cp} >> 18), 128 + (({cp} >> 12) & 63), 128 + (({cp} >> 6) & 63), 128 + ({cp} & 63)] END"
    )
    words = (
        "list_transform(range(0, len(_b) // 4), lambda j: "
        "_b[4*j+1] + _b[4*j+2] * 256 + _b[4*j+3] * 65536 + _b[4*j+4] * 16777216)"
    )
    tail = (
        "list_transform(range(len(_b) // 4 * 4 + 1, len(_b) + 1), "
        "lambda i: CASE WHEN _b[i] > 127 THEN _b[i] + 4294967040 ELSE _b[i] END)"
    )
    s0 = f"SELECT *, ({text}) AS _txt FROM ({source})"
    s1 = f"SELECT *, CAST(flatten(list_transform(range(1, length(_txt) + 1), lambda i: {utf8})) AS UBIGINT[]) AS _b FROM ({s0})"
    s2 = f"SELECT *, len(_b) AS _n, list_concat(CAST({words} AS UBIGINT[]), CAST({tail} AS UBIGINT[])) AS _k FROM ({s1})"
    s3 = f"SELECT *, list_reduce(list_prepend(CAST(42 AS UBIGINT), _k), lambda h, k: {_mix('h', 'k')}) AS _h FROM ({s2})"
    s4 = f"SELECT *, xor(_h, CAST(_n AS UBIGINT)) AS _f1 FROM ({s3})"
    s5 = f"SELECT *, {_mulmod('xor(_f1, _f1 >> 16)', 0x85EBCA6B)} AS _f2 FROM ({s4})"
    s6 = f"SELECT *, {_mulmod('xor(_f2, _f2 >> 13)', 0xC2B2AE35)} AS _f3 FROM ({s5})"
    s7 = f"SELECT *, xor(_f3, _f3 >> 16) AS _f4 FROM ({s6})"
    signed = (
        "CASE WHEN _txt IS NULL THEN 42 WHEN _f4 >= 2147483648 THEN CAST(_f4 AS BIGINT) - 4294967296 "
        "ELSE CAST(_f4 AS BIGINT) END"
    )
    return (
        f"SELECT * EXCLUDE (_txt, _b, _n, _k, _h, _f1, _f2, _f3, _f4), CAST({signed} AS INTEGER) AS {name} "
        f"FROM ({s7})"
    )


SQL_KEY_TEXT = " || ".join(f"CAST({k} AS VARCHAR)" for k in KEY_COLUMNS)
