"""Typed reading of trip rows from CSV text lines.

A line splits at every comma; field *i* belongs to the *i*-th trip column.  Each field is
trimmed of surrounding Unicode white space (no-break spaces included) and read as its
column's declared type.  Timestamps must carry a date and a time; a trailing zone offset
such as ``+05:30`` is dropped and the written wall-clock time kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.schema import TRIP_COLUMNS, declared_type

# Unicode white space: ASCII controls tab to carriage return, information separators,
# space, next line, no-break space, Ogham space, the en quad to hair space range, line
# and paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

HEADER_LINE = ",".join(TRIP_COLUMNS)


def strip_edges(text: Column) -> Column:
    """Text without surrounding white space; null stays null."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trimmed(text: Column) -> Column:
    """Text without surrounding white space; empty text becomes null."""
    t = strip_edges(text)
    return F.when(t != "", t)


def read_field(text: Column, column: str) -> Column:
    """The trimmed field read as the declared type of ``column``; null when empty or
    unreadable."""
    return parse_trimmed(trimmed(text), column)


def parse_trimmed(t: Column, column: str) -> Column:
    """Already trimmed, non-empty-or-null text read as the declared type of ``column``."""
    kind = declared_type(column)
    if isinstance(kind, T.LongType):
        return F.when(t.rlike(_INTEGER), t.try_cast(kind))
    if isinstance(kind, T.DecimalType):
        return F.when(t.rlike(_DECIMAL), t.try_cast(kind))
    if isinstance(kind, T.TimestampNTZType):
        wall = F.concat(
            F.regexp_extract(t, _TIMESTAMP, 1), F.lit(" "), F.regexp_extract(t, _TIMESTAMP, 2)
        )
        return F.when(t.rlike(_TIMESTAMP), wall.try_cast(kind))
    return t


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def is_skipped_line(line: Column) -> Column:
    """Blank lines and header lines carry no trip."""
    t = trimmed(line)
    return t.isNull() | (t == F.lit(HEADER_LINE))


def raw_field_name(column: str) -> str:
    return f"_raw_{column}"


def trimmed_fields(fields: Column) -> list[Column]:
    """The 20 fields by position, trimmed (empty or missing as null), under the names of
    :func:`raw_field_name`."""
    return [trimmed(F.get(fields, i)).alias(raw_field_name(c)) for i, c in enumerate(TRIP_COLUMNS)]


def parsed_fields() -> list[Column]:
    """The 20 trip columns parsed from the columns of :func:`trimmed_fields`."""
    return [parse_trimmed(F.col(raw_field_name(c)), c).alias(c) for c in TRIP_COLUMNS]


def all_fields_readable() -> Column:
    """True when every trimmed field that is not empty was read, given the columns of
    :func:`trimmed_fields` and :func:`parsed_fields`."""
    ok = F.lit(True)
    for c in TRIP_COLUMNS:
        ok = ok & (F.col(raw_field_name(c)).isNull() | F.col(c).isNotNull())
    return ok
