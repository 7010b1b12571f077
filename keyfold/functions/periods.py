"""Monthly periods: the ``yyyy-MM`` label of a wall-clock time and a month's bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(ts: str | Column) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp, zero-padded; null for a null time."""
    return F.date_format(_col(ts), "yyyy-MM")


def _first_day(period: str | Column) -> Column:
    return F.to_date(F.concat(_col(period), F.lit("-01")), "yyyy-MM-dd")


def period_start(period: str | Column) -> Column:
    """First instant (wall clock) of a ``yyyy-MM`` period."""
    return _first_day(period).cast("timestamp_ntz")


def period_end(period: str | Column) -> Column:
    """First instant of the following month: the exclusive end of the period."""
    return F.add_months(_first_day(period), 1).cast("timestamp_ntz")
