"""Exact search for the vectors with the highest inner product.

Score at a time over an impact-ordered index: each dimension's values are quantised, and
the vectors with one quantised value in one dimension form a posting segment.  A query
works through the segments by descending impact and adds up scores.  It stops when the
impacts left can no longer lift any other vector into its best, and scores all that still
could be among them exactly.

Queries and candidates are cut into blocks; every pair of blocks is one task, and only each
query's best of each block travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ImpactIndex:
    """Posting segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray, levels: int = 64):
        self.vectors = vectors
        rows, dimensions = [], []
        lows, highs = [], []
        for dimension, values in enumerate(vectors.T):
            order = np.argsort(values, kind="stable")
            ordered = values[order]
            low, high = int(ordered[0]), int(ordered[-1])
            edges = np.searchsorted(ordered, low + np.arange(1, levels) * max(1, -(-(high - low + 1) // levels)))
            for part in np.split(order, np.unique(edges)):
                if len(part):
                    rows.append(part)
                    dimensions.append(dimension)
                    lows.append(values[part[0]])
                    highs.append(values[part[-1]])
        self.rows, self.dimensions = rows, np.array(dimensions)
        self.lows, self.highs = np.array(lows, np.int64), np.array(highs, np.int64)

    def possible_best(self, query: np.ndarray, k: int, check_every: int = 256) -> np.ndarray:
        """Rows that include the ``k`` best and all ties with them."""
        weight = query[self.dimensions]
        least = np.where(weight >= 0, weight * self.lows, weight * self.highs)
        most = np.where(weight >= 0, weight * self.highs, weight * self.lows)
        # Impacts count from the smallest possible contribution of their dimension.
        floor = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dimensions, least)
        least, most = least - floor[self.dimensions], most - floor[self.dimensions]
        order = np.lexsort((self.dimensions, -most))
        order = order[most[order] > 0]
        scores = np.zeros(len(self.vectors), np.int64)
        slack = np.zeros(len(query), np.int64)  # of segments done: how far values exceed their lows
        ahead = np.zeros(len(query), np.int64)  # the highest impact not yet added
        np.maximum.at(ahead, self.dimensions, most)
        by_dimension = [order[self.dimensions[order] == d] for d in range(len(query))]
        nexts = np.zeros(len(most) + 1, np.int64)
        for own in by_dimension:
            nexts[own[:-1]] = most[own[1:]]
        everything = np.arange(len(scores))
        for start in range(0, len(order), check_every):
            segments = order[start : start + check_every]
            for segment, impact in zip(segments.tolist(), least[segments].tolist()):
                scores[self.rows[segment]] += impact
            done = self.dimensions[segments]
            np.maximum.at(slack, done, most[segments] - least[segments])
            np.minimum.at(ahead, done, nexts[segments])
            bound = int(np.maximum(slack, ahead).sum())
            kth = np.partition(scores, -k)[-k] if k < len(scores) else scores.min()
            possible = np.flatnonzero(scores + bound >= kth)
            if len(possible) <= max(8 * k, len(scores) // 64):
                return possible
        return possible if len(order) else everything


def _search(k: int):
    schema = pa.schema([("query", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(table: pa.Table) -> np.ndarray:
        lists = table.column("vector").combine_chunks()
        return lists.flatten().to_numpy().reshape(len(lists), -1)

    def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and candidates.num_rows:
            index = ImpactIndex(matrix(candidates))
            ids = candidates.column("vec_id").combine_chunks()
            numbers, unknown = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            for row, query in enumerate(matrix(queries)):
                own, key = queries.column("vec_id")[row].as_py(), queries.column("query_key")[row]
                repeats = int(((numbers == own) & ~unknown).sum())
                best = index.possible_best(query, min(k + repeats, len(numbers)))
                best = best[(numbers[best] != own) | unknown[best]]
                scores = index.vectors[best] @ query
                order = np.lexsort((numbers[best], unknown[best], -scores))[:k]
                n = len(order)
                out.append(pa.Table.from_arrays([
                    pa.array([own] * n, pa.int64()), pa.array([key.as_py()] * n, pa.int64()),
                    ids.take(pa.array(best[order])), pa.array(scores[order]),
                ], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    return cell


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 4096, candidate_block: int = 16384
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; all candidates where there are fewer.

    Both tables have ``vec_id`` and ``vector``, an array of long.  Only vectors of one
    length are compared with each other.  Candidates with the query's own id are left out.
    Ties go to the smaller id, with null last.  Repeated query rows are answered once;
    different vectors under one query id are answered each on its own.
    """
    queries = queries.select("vec_id", "vector", F.xxhash64("vec_id", "vector").alias("query_key")).dropDuplicates(["vec_id", "query_key"])
    down = max(1, -(-queries.count() // query_block))
    across = max(1, -(-candidates.count() // candidate_block))
    left = queries.withColumn("down", F.pmod("query_key", F.lit(down)).cast("int")).withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))
    )
    right = candidates.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(across)).cast("int").alias("across")
    ).withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    cell = ["down", "across", F.size("vector")]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(k), "query long, query_key long, vec_id long, score long"
    )
    best = Window.partitionBy("query", "query_key").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
    )


def quantised(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(``scale`` * x).  Vectors
    that are null, empty, or hold a null or non-finite component are left out."""
    x = F.col(vector_column).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size(x) > 0) & sound).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )
