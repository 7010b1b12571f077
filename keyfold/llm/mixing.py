"""Mixing sources to target weights.

Every row gets a repeatable random key.  Rows are put in key order within their source, a
running total of their sizes is made across the cluster, and each source is cut exactly at
its budget.  A source whose budget exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import free_names, present, set_aside, with_running_total

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(column: str) -> F.Column:
    return F.coalesce(F.regexp_count(column, F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, most_epochs: float = 3.0) -> dict:
    """Each source's share of the total size by weight, at most ``most_epochs`` times its
    own size; what is cut off goes to the others by weight."""
    left, open_sources, result = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        share = {s: left * weights[s] / weight if weight else 0.0 for s in open_sources}
        full = {s for s in open_sources if share[s] > most_epochs * sizes[s]}
        if not full:
            return result | share
        for s in full:
            result[s] = most_epochs * sizes[s]
        left -= sum(result[s] for s in full)
        open_sources -= full
    return result


def cyclic_weights(sources: list, cycle: tuple = (5, 2, 1)) -> dict:
    """Weights in turn for the sources in code-point order, null last."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(order)}


def mix_sources(
    docs: DataFrame,
    weights: dict | Callable[[list], dict] = cyclic_weights,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    most_epochs: float = 3.0,
    seed: int = 42,
    bucket_words: int = 1 << 24,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (the source's budget in
    words) and ``taken``: the words the mix takes of the row, repeats counted.

    ``weights`` names a weight for each source (null is one), or makes them from the list
    of sources; the sources must fit on the driver, as their weights do.  The row that
    crosses its source's budget is taken in part, so each source's words sum to its
    budget, rounded.  Null texts have size 0 and nothing is taken of them.  Rows that agree
    in id and text are neighbours in the order, and which of them is cut is left open.
    Columns of the result names are replaced.

    The order is sorted in buckets of about ``bucket_words`` words, so a task's share stays
    the same however large a source is; the result doesn't depend on it.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    key, bucket, stratum, before = free_names(docs, "mix_key", "mix_bucket", "mix_stratum", "mix_before")
    sized = docs.withColumn("size", word_count(text_column))
    found = sized.groupBy(source_column).agg(F.sum("size"), F.count("*")).collect()
    sizes = {s: n for s, n, _ in found}
    buckets = max(1024, sum(n + rows for _, n, rows in found) // bucket_words)
    given = weights(list(sizes)) if callable(weights) else {s: weights.get(s, 0) for s in sizes}
    budget = targets(sizes, given, most_epochs)
    plan = docs.sparkSession.createDataFrame(
        [("0" if s is None else f"1{s}", n, float(budget[s])) for s, n in sizes.items()],
        f"`{stratum}` string, source_size long, target double",
    )
    ordered = (
        sized.withColumn(stratum, present(source_column))
        .withColumn(key, F.xxhash64(F.lit(seed), id_column, text_column))
        .withColumn(bucket, F.floor(F.col(key) / F.lit(2.0**64 / buckets)))
    )
    placed = with_running_total(ordered, [stratum], bucket, [key], F.col("size"), before).join(plan, stratum)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", words - epochs * F.col("source_size") - F.col(before)))
    return placed.withColumn("taken", (epochs * F.col("size") + part).cast("long")).select(
        *docs.columns, "size", "source_size", "target", "taken"
    )


def mixed_rows(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, and the row at its
    source's budget cut after its last word taken.  Rows of size 0 stay out."""
    docs, own = set_aside(docs, "size", "source_size", "target", "taken")
    mixed = mix_sources(docs, text_column=text_column, **options)
    part = F.col("taken") % F.col("size")
    # Pieces that each end with a word keep the text's own spacing.
    pieces = F.split(F.col(text_column), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, F.lit(1), part.cast("int")), "")
    whole = F.array_repeat(F.col(text_column), F.floor(F.col("taken") / F.col("size")).cast("int"))
    texts = F.when(part > 0, F.concat(whole, F.array(head))).otherwise(whole)
    (copy,) = free_names(mixed, "copy")
    return (
        mixed.where("taken > 0")
        .withColumn(copy, F.explode(texts))
        .withColumn(text_column, F.col(copy))
        .select(*own)
    )
