"""Small trial loads and previews: a Bernoulli sample, a repeatable key sample and an
ordered preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import key_sample_point
from keyfold.schema import KEY_COLUMNS


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_sample(df: DataFrame, fraction: float, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows whose key's MD5 point falls below ``fraction`` x 2**32: the same trips on
    every run and any partitioning, all rows of a kept key together."""
    return df.where(key_sample_point(keys) < F.lit(float(fraction) * 4294967296.0))


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order`` (nulls first).  Planned as a
    per-partition top-n and one merge, not a global sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
