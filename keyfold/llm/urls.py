"""Allow and block lists of hosts and paths, applied to URLs.

The listed canonical URLs (host and path) are hashed into a blocked Bloom filter: each
sets a few bits of one 64-bit block, so a look-up reads one number.  A URL's own host and
path yield the canonical URLs that could be listed for it; those that pass the filter go
to an exact join with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import free_names

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host`` (ASCII capitals made small) and ``path``, both empty where
    the URL is null or has no ``://``.  Columns of these names are replaced."""
    at = F.locate("://", F.col(url_column))
    rest = F.when(at > 0, F.substring(F.col(url_column), at + 3, F.length(url_column))).otherwise("")
    return pages.drop("host", "path").select(
        "*",
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _block(key: F.Column, blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: F.Column) -> F.Column:
    """Four of the 64 bits of a block."""
    pick = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(pick, shift).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with ``bits``: the filter's blocks in order, for a table of one text column."""
    (key,) = keys.columns
    filled = keys.groupBy(_block(F.col(key), blocks).alias("id")).agg(F.bit_or(_bits(F.col(key))).alias("bits"))
    every = keys.sparkSession.range(blocks).join(filled, "id", "left")
    entry = F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.array_sort(F.collect_list(entry)).alias("blocks")).select(F.col("blocks.bits").alias("bits"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    most_blocks: int = 1 << 17,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the longest rule that
    fits, else null) and ``verdict`` (the rule's, else ``default``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  Of equally long rules the one
    with the longer host counts, and of equal rules a block.  The filter has one block for
    every four rules, and ``most_blocks`` (1 MB) at most: a longer list only sends more
    URLs to the exact join.  Null URLs and URLs without ``://`` have an empty host and path.
    Columns of the result names are replaced.
    """
    pages = with_host_and_path(pages.drop("rule", "verdict"), url_column)
    rules = rules.select(F.concat("host", "path").alias("rule"), "host", "path", "verdict").where("rule is not null")
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    shapes = [(row.labels, row.length) for row in shapes.collect()]
    judged = pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    if not shapes:
        return judged
    blocks = min(most_blocks, 1 << max(0, (rules.count() // 4).bit_length()))
    bits = bloom_filter(rules.select("rule"), blocks).scalar()

    labels = F.size(F.split("host", r"\."))
    could_be = F.filter(
        F.array(*[
            F.when(
                (labels >= n) & (F.length("path") >= length),
                F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)),
            )
            for n, length in sorted(shapes)
        ]),
        lambda key: key.isNotNull(),
    )
    possible, found, key = free_names(pages, "possible", "found", "key")
    sent = (
        pages.select("host", "path", F.explode(could_be).alias(key))
        .where(F.get(bits, _block(F.col(key), blocks)).bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)))
    )
    exact = rules.select(
        F.col("rule").alias(key),
        F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"), "verdict", "rule").alias(found),
    )
    best = sent.join(exact, key).groupBy("host", "path").agg(F.max(found).alias(found))
    return (
        pages.join(best, ["host", "path"], "left")
        .withColumn("rule", F.col(f"{found}.rule"))
        .withColumn("verdict", F.coalesce(f"{found}.verdict", F.lit(default)))
        .select(*pages.columns, "rule", "verdict")
    )
