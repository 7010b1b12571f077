"""The four relations between a target and a batch on a business key.

Keys match part by part with null equal to null.  Every operator first reduces the side
it only needs for its keys (distinct keys, or row counts per key) with a map-side
partial aggregate, so a key that holds a third of all rows costs one row in the shuffle
of that side.  The other side keeps its rows; adaptive execution may split its hot
partitions (skew join) or broadcast the reduced side when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import null_safe_equal
from keyfold.schema import KEY_COLUMNS


def _renamed(keys: Sequence[str], prefix: str) -> list[str]:
    return [f"{prefix}{k}" for k in keys]


def distinct_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, prefix: str = "_k_") -> DataFrame:
    """Distinct keys of ``df`` under prefixed names (null equal to null)."""
    return df.select(*[F.col(k).alias(n) for k, n in zip(keys, _renamed(keys, prefix))]).distinct()


def key_counts(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, prefix: str = "_k_", name: str = "_n"
) -> DataFrame:
    """Rows per key of ``df``, keys under prefixed names."""
    return (
        df.select(*[F.col(k).alias(n) for k, n in zip(keys, _renamed(keys, prefix))])
        .groupBy(*_renamed(keys, prefix))
        .agg(F.count(F.lit(1)).alias(name))
    )


def rows_without_key(rows: DataFrame, other: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows of ``rows`` whose key has no row in ``other`` (a left anti-join on
    ``other``'s distinct keys)."""
    return rows.join(_whole_keys(other, keys), F.struct(*keys) == F.col("_key"), "left_anti")


def rows_with_key(rows: DataFrame, other: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Rows of ``rows`` whose key has at least one row in ``other``, each once."""
    return rows.join(_whole_keys(other, keys), F.struct(*keys) == F.col("_key"), "left_semi")


def _whole_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``df``, each as one value.  Within such a value null equals null, and
    the join meets the keys in the partitions that made them distinct."""
    return df.select(F.struct(*keys).alias("_key")).distinct()


def repeat_rows(df: DataFrame, times: str, step: int = 1 << 12) -> DataFrame:
    """Each row repeated ``times`` times (a positive integer column, then dropped).

    Rows are repeated in three steps of at most ``step`` times each (the first one grows
    beyond that only past ``step`` ** 3 copies), so the arrays behind it stay short.  The
    ``transform`` in the first two keeps them out of generated code, which would put all
    copies of a row in memory; this way they are passed on one by one."""
    last = f"(cast({times} as bigint) - 1) div {step}"
    blocks = df.withColumn("_block", F.explode(F.expr(f"transform(sequence(0L, {last} div {step}), i -> i * {step}L)")))
    rest = f"least({last} - _block, {step - 1}L)"
    groups = blocks.withColumn("_rep", F.explode(F.expr(f"transform(sequence(0L, {rest}), i -> (_block + i) * {step}L)")))
    copies = f"least(cast({times} as bigint) - _rep, {step}L)"
    return groups.withColumn("_rep", F.explode(F.expr(f"sequence(1L, {copies})"))).drop("_block", "_rep", times)


def rows_per_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str] = KEY_COLUMNS, keep_unmatched: bool = False
) -> DataFrame:
    """Each row of ``rows`` once per row of ``other`` with its key.

    This is the multiplicity of an equi-join projected to one side, computed from the
    other side's row counts instead of pairing rows.  With ``keep_unmatched`` rows whose
    key has no partner stay once (the projection of a left or full outer join).
    """
    counts = key_counts(other, keys)
    how = "left" if keep_unmatched else "inner"
    joined = rows.join(counts, null_safe_equal(keys, _renamed(keys, "_k_")), how)
    joined = joined.withColumn("_n", F.coalesce(F.col("_n"), F.lit(1)))
    return repeat_rows(joined.drop(*_renamed(keys, "_k_")), "_n")


def full_outer_pairs(
    target: DataFrame,
    batch: DataFrame,
    target_values: dict[str, str],
    batch_values: dict[str, str],
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Full outer join of target and batch on the key, projected to the key parts
    (from whichever side exists) and a few value columns of each side.

    ``target_values`` / ``batch_values`` map an output name to a column of that side.
    A key with *m* target and *n* batch rows gives *m* x *n* rows, an unmatched row
    gives one.  Each side is first reduced to its distinct (key, values) with a copy
    count, so repeated rows are paired once and re-expanded by count afterwards.
    """
    t_keys, b_keys = _renamed(keys, "_t_"), _renamed(keys, "_b_")
    t = (
        target.select(
            *[F.col(k).alias(n) for k, n in zip(keys, t_keys)],
            *[F.col(c).alias(o) for o, c in target_values.items()],
        )
        .groupBy(*t_keys, *target_values)
        .agg(F.count(F.lit(1)).alias("_tn"))
    )
    b = (
        batch.select(
            *[F.col(k).alias(n) for k, n in zip(keys, b_keys)],
            *[F.col(c).alias(o) for o, c in batch_values.items()],
        )
        .groupBy(*b_keys, *batch_values)
        .agg(F.count(F.lit(1)).alias("_bn"))
    )
    # A left join and the batch rows it leaves out: unlike a full outer join, both can be
    # split where one key holds many rows.
    with_target = t.join(b, null_safe_equal(t_keys, b_keys), "left")
    seen = t.select(*[F.col(k).alias(f"_s{k}") for k in t_keys]).distinct()
    batch_only = b.join(seen, null_safe_equal([f"_s{k}" for k in t_keys], b_keys), "left_anti")
    joined = with_target.unionByName(batch_only, allowMissingColumns=True)
    # A key part comes from the target when a target row exists, else from the batch.
    has_target = F.col("_tn").isNotNull()
    out = joined.select(
        *[F.when(has_target, F.col(tk)).otherwise(F.col(bk)).alias(k) for k, tk, bk in zip(keys, t_keys, b_keys)],
        *target_values,
        *batch_values,
        (F.coalesce(F.col("_tn"), F.lit(1)) * F.coalesce(F.col("_bn"), F.lit(1))).alias("_n"),
    )
    return repeat_rows(out, "_n")
