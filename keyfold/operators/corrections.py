"""Corrections within trip data: charges that were reversed, and keys delivered again with
one part changed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import null_safe_equal
from keyfold.operators.joins import rows_without_key
from keyfold.schema import KEY_COLUMNS, MONEY_COLUMNS
from keyfold.sinks.files import stage

CANCELLED = "cancelled"


def mark_reversed(
    rows: DataFrame, keys: Sequence[str] = KEY_COLUMNS, money: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """``rows`` with ``cancelled``: whether the row's key also has a row with all amounts
    negated (null opposite null).  Rows without any amount other than zero never are.

    Both rows of such a pair agree once their first amount is made positive.  Reversals are
    few: they are looked for among the charges first, and only what is on both sides is
    joined back.  ``rows`` is read three times, so stage it if it is costly to make."""
    own, plain = [f"_k_{k}" for k in keys], [f"_m_{m}" for m in money]
    first = F.coalesce(*[F.when(F.col(m) != 0, F.signum(m)) for m in money])
    signed = rows.withColumn("_sign", first.cast("int"))
    signed = signed.withColumns({p: F.when(F.col("_sign") < 0, -F.col(m)).otherwise(F.col(m)) for p, m in zip(plain, money)})
    others = [*own, *[f"_o{p}" for p in plain]]
    reversals, _ = stage(signed.where("_sign < 0").select(*keys, *plain).distinct().toDF(*others), "reversals")
    same = null_safe_equal([*keys, *plain], others) & F.col("_sign").isNotNull()
    charged = signed.where("_sign > 0").select(*keys, *plain, "_sign").join(reversals, same, "left_semi")
    both, _ = stage(charged.drop("_sign").distinct().toDF(*others).withColumn("_both", F.lit(True)), "reversed")
    found = signed.join(both, same, "left")
    return found.select(*rows.columns, F.coalesce("_both", F.lit(False)).alias(CANCELLED))


def corrected_keys(
    batches: DataFrame, target: DataFrame, by: str = "batch_month", keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Pairs of a delivered key that ``target`` lacks and a target key that differ in one
    part, while the other parts are equal and not null: ``by``, the new key,
    ``changed_part`` and the old key with the prefix ``old_``.

    A key is looked up once for each part, by its other parts.  Hardly any lookup meets
    another, so short hashes of all lookups are compared first, and only the keys whose
    hashes are on both sides are joined."""
    old = [f"old_{k}" for k in keys]
    held = target.select(*[F.col(k).alias(o) for k, o in zip(keys, old)]).distinct()
    new, _ = stage(rows_without_key(batches.select(by, *keys).distinct(), target, keys), "new-keys")

    def by_other_parts(rows: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
        """Each key once for every part without which it is complete, that part hidden."""

        def hidden(part: str, column: str) -> F.Column:
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns if c != column])
            shown = [(F.lit(None).cast(rows.schema[c].dataType) if c == column else F.col(c)).alias(f"{prefix}{k}")
                     for c, k in zip(columns, keys)]
            # Equal values hash alike only in the same type.
            others = [F.col(c).try_cast(target.schema[k].dataType) for c, k in zip(columns, keys) if c != column]
            hashed = F.xxhash64(F.lit(part), *others).alias(f"{prefix}hash")
            return F.when(complete, F.struct(hashed, F.lit(part).alias(f"{prefix}part"), *shown))

        looks = F.filter(F.array(*[hidden(k, c) for k, c in zip(keys, columns)]), lambda x: x.isNotNull())
        return rows.select("*", F.inline(looks))

    looked_up, offered = by_other_parts(new, keys, "_n_"), by_other_parts(held, old, "_o_")
    hashes = looked_up.select(F.col("_n_hash").alias("_hash"), F.lit(True).alias("_is_new")).unionByName(
        offered.select(F.col("_o_hash").alias("_hash"), F.lit(False).alias("_is_new"))
    )
    sides = hashes.groupBy("_hash").agg((F.min("_is_new") != F.max("_is_new")).alias("_both"))
    shared, _ = stage(sides.where("_both").select("_hash"), "met-keys")
    looked_up = looked_up.join(shared, F.col("_n_hash") == F.col("_hash"), "left_semi")
    offered = offered.join(shared, F.col("_o_hash") == F.col("_hash"), "left_semi")
    names = ["part", *keys]
    # Spark takes the lookups for as small as the keys they come from and would broadcast
    # them, however many there are.
    met = looked_up.join(
        offered.hint("merge"), null_safe_equal([f"_n_{n}" for n in names], [f"_o_{n}" for n in names])
    )
    # The hidden parts differ, as the target lacks the new key.
    return met.select(by, *keys, F.col("_n_part").alias("changed_part"), *old)
