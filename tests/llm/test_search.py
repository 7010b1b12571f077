"""Vector search against scoring every pair."""

import random
from math import floor

from pyspark.sql import functions as F

from keyfold.llm.search import quantised, top_inner_products


def test_the_best_of_all_pairs_with_ties_and_odd_vectors(spark):
    pick = random.Random(6)
    rows = [(i, [pick.gauss(0, 0.3) for _ in range(8)], 0) for i in range(700)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(40)]  # copies of a query's vector
    rows += [(i, None, 0) for i in (100, 2000)] + [(2001, [0.1, None], 0), (2002, [float("nan")] * 8, 0), (2003, [float("inf")] * 8, 0), (2004, [], 0)]
    rows += [(None, rows[3][1], 0), (200, rows[5][1], 0), (300, rows[300][1], 0), (5, [1.0, 2.0], 0), (600, [0.5, 0.5], 0)]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"))
    queries = vectors.where("vec_id % 100 = 0")
    found = top_inner_products(queries, vectors, k=10, query_block=4, candidate_block=200).collect()

    sound = [(i, tuple(floor(1024 * x) for x in v)) for i, v, _ in rows if v and all(x is not None and abs(x) < float("inf") for x in v)]
    want = []
    for own, query in {(i, v) for i, v in sound if i is not None and i % 100 == 0}:
        scores = [(-sum(a * b for a, b in zip(query, v)), i is None, i or 0) for i, v in sound if i != own and len(v) == len(query)]
        want += [(own, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_empty_sides(spark):
    vectors = quantised(spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<float>"))
    none = vectors.where(F.lit(False))
    assert top_inner_products(none, vectors).collect() == []
    assert top_inner_products(vectors, none).collect() == []
    assert top_inner_products(vectors, vectors).collect() == []
