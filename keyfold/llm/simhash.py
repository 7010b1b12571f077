"""Near-duplicate documents by SimHash, found with a generalised pigeonhole search.

Two fingerprints within ``distance`` bits must agree closely in at least one of several
parts of the 64 bits.  Bits that tend to agree are put in one part; each part gets its own
threshold, chosen by dynamic programming so that the estimated number of candidates and
probes is smallest.  Every fingerprint is indexed by its parts and probes all part values
within the part's threshold; candidates are verified by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import components
from keyfold.llm.frames import free_names, staged
from keyfold.llm.memory import give_back_memory
from keyfold.llm.words import LOWER

_LOWER = LOWER.tobytes()
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash as a signed 64-bit number; 0 for a text without words."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    tops = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts, tops)], dtype=">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text_column: str, shingle: int = 4) -> F.Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = None
        for text in batches:
            yield pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")
        del text
        give_back_memory()

    return of(F.col(text_column))


def _bit_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros((BITS, BITS), np.int64), 0
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype(">u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
        total += np.rint(bits.T @ bits).astype(np.int64)
        n += len(values)
    both = np.append(total.ravel(), n)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both))), pa.array(both)], ["place", "n"])


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set (64 x 64 counts)."""
    rows = prints.mapInArrow(_bit_products, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    counts = np.zeros(BITS * BITS + 1, np.int64)
    for place, n in rows:
        counts[place] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in parts of near equal width, each started with the first free bit and filled
    with those that correlate most with it."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        width = len(free) // (parts - part)
        free.sort(key=lambda b, seed=free[0]: (b != seed, -round(correlation[seed, b], 3), b))
        groups.append(sorted(free[:width]))
        free = sorted(free[width:])
    return groups


def _cost(n: int, both: np.ndarray, bits: list[int], threshold: int) -> float:
    """Estimated candidates and probes of one part, taking its bits as independent."""
    if threshold < 0:
        return 0.0
    share = both.diagonal()[bits] / max(n, 1)
    differ = np.zeros(threshold + 1)
    differ[0] = 1
    for p in 2 * share * (1 - share):
        differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
        differ[0] *= 1 - p
    probes = sum(comb(len(bits), k) for k in range(threshold + 1))
    return n * n / 2 * differ.sum() + 10.0 * n * (1 + probes)


def choose_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds of the smallest estimated cost.  The thresholds, each plus
    one, sum to ``distance`` + 1; so a pair cannot exceed all of them."""
    best, chosen = float("inf"), []
    for parts in range(1, distance + 2):
        groups = group_bits(n, both, parts)
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, thresholds) in least.items():
                for more in range(min(distance + 1 - spent, 4) + 1):
                    total = cost + _cost(n, both, bits, more - 1)
                    if total < step.get(spent + more, (float("inf"),))[0]:
                        step[spent + more] = (total, [*thresholds, more - 1])
            least = step
        if distance + 1 in least and least[distance + 1][0] < best:
            best, thresholds = least[distance + 1]
            chosen = [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]
    return chosen


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    return [_mask(c) for k in range(most + 1) for c in combinations(bits, k)]


def _part(number: int, value: F.Column) -> F.Column:
    return F.struct(F.lit(number).alias("part"), value.alias("value"))


def _probes(number: int, bits: list[int], threshold: int) -> F.Column:
    """All values of a part within ``threshold`` bits of the fingerprint's own."""
    own = F.col("print").bitwiseAND(F.lit(_mask(bits)))
    flips = F.array(*[F.lit(m) for m in _flips(bits, threshold)])
    return F.transform(flips, lambda flip: _part(number, own.bitwiseXOR(flip)))


def linked_prints(prints: DataFrame, distance: int = 4, crowded: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (one column) within
    ``distance`` bits of each other, directly or through others.

    A part value shared by more than ``crowded`` fingerprints isn't searched pair by
    pair.  Its members are linked through midpoints instead: two fingerprints within the
    distance share a value half-way between them, and all around one such value are
    linked to the smallest near it, from which they are within the distance too.
    """
    prints = prints.toDF("print")
    n, both = bit_statistics(prints)
    parts = choose_parts(n, both, distance)
    entry = F.array(*[_part(i, F.col("print").bitwiseAND(F.lit(_mask(bits)))) for i, (bits, _) in enumerate(parts)])
    probe = F.concat(*[_probes(i, bits, threshold) for i, (bits, threshold) in enumerate(parts)])
    index = prints.select("print", F.inline(entry))
    probes = prints.select("print", F.inline(probe))
    crowds = index.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("part", "value")
    crowds = staged(crowds, "crowded-parts")
    calm = index if crowds.isEmpty() else index.join(crowds, ["part", "value"], "left_anti")
    a, b = probes.withColumnRenamed("print", "a"), calm.withColumnRenamed("print", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    same = (a["part"] == b["part"]) & (a["value"] == b["value"])
    links = a.join(b, same & (F.col("a") < F.col("b")) & near).select("a", "b")
    if calm is not index:
        members = probes.join(crowds, ["part", "value"], "left_semi").select("print").distinct()
        links = links.union(_midpoint_links(members, distance))
    return links.distinct()


def _midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    def around(reach: int) -> DataFrame:
        flips = F.array(*[F.lit(m) for m in _flips(list(range(BITS)), reach)])
        points = F.transform(flips, lambda m: F.col("print").bitwiseXOR(m))
        return prints.select("print", F.explode(points).alias("point"))

    half = distance // 2
    hubs = around(half).groupBy("point").agg(F.min("print").alias("hub"))
    met = around(distance - half).join(hubs, "point").where("hub <> print")
    return met.select(F.least("hub", "print").alias("a"), F.greatest("hub", "print").alias("b"))


def near_duplicate_groups(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``print`` and ``root`` for every fingerprint that has others near it; the root is
    the same for all that are connected by steps of at most ``distance`` bits."""
    distinct = staged(prints.toDF("print").distinct(), "fingerprints")
    links = staged(linked_prints(distinct, distance), "fingerprint-links")
    return components(links).toDF("print", "root")


def with_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with ``fingerprint`` (64 bits, signed) and ``component_id``, the smallest
    id among all documents reachable over steps of at most ``distance`` bits.

    Texts without words share the fingerprint zero.  Rows without an id are grouped too
    but never name a group; a group of nothing else has a null ``component_id``.  The rows
    are written to the shared work folder once, with only the columns given.  Columns of
    the two result names are replaced.
    """
    docs = docs.drop("fingerprint", "component_id")
    return with_groups(docs.withColumn("fingerprint", fingerprint_column(text_column, shingle)), id_column, distance)


def with_groups(prints: DataFrame, id_column: str = "doc_id", distance: int = 4) -> DataFrame:
    """``prints``, rows with a ``fingerprint``, and their ``component_id`` as in
    :func:`with_near_duplicates`.  Leave the texts out where the result needn't have them:
    all columns are written once."""
    prints = prints.drop("component_id")
    found = staged(prints, "fingerprinted")
    root, own = free_names(found, "root", "own")
    groups = near_duplicate_groups(found.select("fingerprint"), distance).toDF("fingerprint", root)
    smallest = found.groupBy("fingerprint").agg(F.min(id_column).alias(own)).join(groups, "fingerprint", "left")
    smallest = smallest.withColumn(root, F.coalesce(root, "fingerprint"))
    names = smallest.groupBy(root).agg(F.min(own).alias("component_id"))
    of_print = smallest.join(names, root).select("fingerprint", "component_id")
    return found.join(of_print, "fingerprint").select(*prints.columns, "component_id")


def keep_one_of_each(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id,
    or one without an id where the group has no other.

    The rows are written to the shared work folder once, each with a number of its own,
    so that of several equal rows one stays too.
    """
    row, mark = free_names(docs, "row", "fingerprint")
    marked = docs.withColumn(row, F.expr("uuid()")).withColumn(mark, fingerprint_column(text_column, shingle))
    marked = staged(marked, "fingerprinted")
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column), F.col(row).alias("row"))
    slim = marked.select(F.col(mark).alias("print"), order.alias("place"))
    groups = near_duplicate_groups(slim.select("print"), distance)
    grouped = slim.join(groups, "print", "left")
    kept = grouped.groupBy(F.coalesce("root", "print")).agg(F.min("place").alias("place"))
    return marked.join(kept.select(F.col("place.row").alias(row)), row, "left_semi").select(*docs.columns)
