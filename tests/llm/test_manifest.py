"""Merkle manifests against trees built level by level."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm.manifest import folded, height, leaf_digest, position, with_proofs


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def _siblings(levels, index):
    found = []
    for nodes in levels[:-1]:
        start = index // 16 * 16
        found.append((index - start, "".join(nodes[start:index] + nodes[index + 1 : start + 16])))
        index //= 16
    return found


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 300, 4097])
def test_positions_follow_the_order_of_completion(leaves):
    log, counts = [], [0] * (height(leaves) + 1)

    def complete(level, last):
        log.append((level, counts[level]))
        counts[level] += 1
        if level < height(leaves) and (counts[level] % 16 == 0 or last):
            complete(level + 1, last)

    for leaf in range(leaves):
        complete(0, leaf == leaves - 1)
    assert [int(position(level, np.array([i]), leaves)[0]) for level, i in log] == list(range(len(log)))


def test_proofs_equal_those_of_whole_trees(spark):
    # One group is taller than one builder's block; another has one row, which repeats a digest.
    rows = [(i, "large") for i in range(9000)] + [(3, None), (None, None), (5, "é"), (5, "é"), (1, "zone")]
    docs = spark.createDataFrame([(i, g, "x") for i, g in rows], "doc_id long, source string, tree string")
    docs = docs.withColumn("leaf", leaf_digest(["doc_id", "source"])).repartition(7)
    got = with_proofs(docs).withColumn("folded", folded("leaf"))
    assert got.columns == [*docs.columns, "subroot", "root", "proof", "folded"]

    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for i, g in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(g, []).append((i, _hash(text(i), text(g))))
    trees = {g: _levels([leaf for _, leaf in members]) for g, members in groups.items()}
    top = _levels([t[-1][0] for t in trees.values()])
    want = []
    for k, (g, members) in enumerate(groups.items()):
        for at, (i, leaf) in enumerate(members):
            want.append((str(i), str(g), leaf, trees[g][-1][0], top[-1][0], top[-1][0], tuple(_siblings(trees[g], at) + _siblings(top, k))))
    found = [(str(r.doc_id), str(r.source), r.leaf, r.subroot, r.root, r.folded, tuple(map(tuple, r.proof))) for r in got.collect()]
    assert sorted(found) == sorted(want)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, root string").withColumn("leaf", leaf_digest(["doc_id"]))
    row = with_proofs(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert with_proofs(docs.limit(0)).count() == 0


def test_changed_rows_are_found(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    docs = docs.withColumn("leaf", leaf_digest(["doc_id", "text"]))
    proven = with_proofs(docs).withColumn("text", F.when(F.col("doc_id") == 42, "other").otherwise(F.col("text")))
    changed = proven.withColumn("found", leaf_digest(["doc_id", "text"])).where(folded("found") != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [42]
