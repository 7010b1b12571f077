"""Cutting a corpus into shards that each hold every source in proportion.

Rows are shuffled by a seeded key and ranked within their source.  Sorted by fractional
rank (rank over the source's size), the sources interleave evenly, so any stretch of the
order has the mixture of the whole; the order is cut into stretches of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import free_names, present, with_running_total


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    bucket_rows: int = 1 << 15,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it.

    Row counts of shards differ by one at most, and slots have no gaps.  Rows without a
    source are a source of their own.  Rows that agree in id and text are neighbours in
    the order, in any sequence.  Columns of the result names are replaced.

    Both orders are sorted in buckets of about ``bucket_rows`` rows, so a task's share stays
    the same however large the corpus is; the result doesn't depend on it.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    buckets = max(1024, total // bucket_rows)
    names = free_names(docs, "stratum", "key", "bucket", "rank", "rows", "fraction", "slice", "everything", "place")
    stratum, key, bucket, rank, rows, fraction, cut, everything, place = names
    keyed = (
        docs.withColumn(stratum, present(source_column))
        .withColumn(key, F.xxhash64(F.lit(seed), id_column, text_column))
        .withColumn(bucket, F.floor(F.col(key) / F.lit(2.0**64 / buckets)))
    )
    sizes = keyed.groupBy(stratum).agg(F.count("*").alias(rows))
    ranked = with_running_total(keyed, [stratum], bucket, [key], F.lit(1), rank).join(sizes, stratum)
    spread = (
        ranked.withColumn(fraction, (F.col(rank) + 0.5) / F.col(rows))
        .withColumn(cut, F.floor(F.col(fraction) * buckets))
        .withColumn(everything, F.lit(0))
    )
    placed = with_running_total(spread, [everything], cut, [fraction, stratum, key], F.lit(1), place)
    return (
        placed.withColumn("shard", F.expr(f"cast(`{place}` * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"`{place}` - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*docs.columns, "shard", "slot")
    )
