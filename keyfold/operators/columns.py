"""Merging deliveries whose columns appear, vanish or change case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.merge import merge_scd1
from keyfold.schema import KEY_COLUMNS, TRIP_SCHEMA


def grown_schema(held: T.StructType, delivered: T.StructType, declared: T.StructType = TRIP_SCHEMA) -> T.StructType:
    """The columns of ``held``, then those that only ``delivered`` has, under the name and
    type that ``declared`` gives them, if any.  Names match whatever their case."""
    known = {f.name.lower() for f in held}
    types = {f.name.lower(): f for f in declared}
    new = [types.get(f.name.lower(), f) for f in delivered if f.name.lower() not in known]
    return T.StructType([*held, *[T.StructField(f.name, f.dataType) for f in new]])


def fit_columns(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``.  A column that ``rows`` lacks is null, and so
    is a value that does not fit its type."""
    own = {c.lower(): c for c in rows.columns}
    if len(own) < len(rows.columns):
        raise ValueError(f"columns that differ only by case: {rows.columns}")
    values = [F.col(f"`{own[f.name.lower()]}`") if f.name.lower() in own else F.lit(None) for f in schema]
    return rows.select(*[v.try_cast(f.dataType).alias(f.name) for v, f in zip(values, schema)])


def merge_growing(target: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Type 1 upsert that keeps every column of both sides (see :func:`grown_schema`)."""
    schema = grown_schema(target.schema, batch.schema)
    return merge_scd1(fit_columns(target, schema), fit_columns(batch, schema), keys)
