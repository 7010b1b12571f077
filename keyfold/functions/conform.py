"""Conform raw batch rows to the target's declared column types.

Whole numbers widen to ``bigint``; wall-clock times stay ``timestamp_ntz``; distances,
rate codes and money become ``decimal(10,2)``.  A double is rounded half up from its
shortest decimal text, and a value that needs more than 8 integer digits (or is NaN or
infinite) becomes null instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.schema import DECIMAL_COLUMNS, TRIP_COLUMNS, declared_type


def conformed(column: str) -> Column:
    """One trip column cast to its declared type; null where the value does not fit."""
    target = declared_type(column)
    src = F.col(column)
    if column in DECIMAL_COLUMNS:
        return src.try_cast(target).alias(column)
    return src.cast(target).alias(column)


def conform_trips(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 20 trip columns in declared order and types, then ``extra`` columns as they are."""
    return df.select(*[conformed(c) for c in TRIP_COLUMNS], *extra)


def unfit_columns(columns: Sequence[str] = DECIMAL_COLUMNS) -> Column:
    """Names of the decimal columns whose non-null value cannot be stored as
    ``decimal(10,2)``, as an array (empty when the row fits)."""
    checks = [
        F.when(F.col(c).isNotNull() & conformed(c).isNull(), F.lit(c)) for c in columns
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
