"""Near-duplicate groups against comparing all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from keyfold.llm.simhash import (
    choose_parts,
    fingerprint,
    keep_one_of_each,
    linked_prints,
    with_near_duplicates,
)
from keyfold.llm.components import components


def plain_fingerprint(text, shingle=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    value = 0
    for bit in range(64):
        ones = sum(xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1 for s in shingles)
        value |= (2 * ones > len(shingles)) << bit
    return value - (1 << 64) if value >> 63 else value


def groups_of(prints, distance):
    """Smallest member of each connected group."""
    prints, root = sorted(prints), {}
    for start in prints:
        if start in root:
            continue
        reached = [start]
        root[start] = start
        for p in reached:
            for q in prints:
                if q not in root and bin((p ^ q) & (2**64 - 1)).count("1") <= distance:
                    root[q] = start
                    reached.append(q)
    return root


def test_fingerprints():
    for text in (None, "", "  \n", "One", "One two THREE", "a b c d", "a b c d e é É x y Z " * 50):
        assert fingerprint(text, 4) == plain_fingerprint(text)


def near_prints(n, seed):
    pick, prints = random.Random(seed), set()
    while len(prints) < n:
        p = pick.getrandbits(64)
        for _ in range(pick.randint(1, 12)):
            prints.add(p - (1 << 64) if p >> 63 else p)
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                p ^= 1 << bit
    return prints


def test_links_connect_the_same_groups_with_and_without_crowded_parts(spark):
    for distance, crowded in ((4, 4096), (4, 1), (3, 1)):
        prints = near_prints(300 if crowded > 1 else 60, distance + crowded)
        table = spark.createDataFrame([(p,) for p in prints], "print long")
        found = {r.node: r.root for r in components(linked_prints(table, distance, crowded)).collect()}
        assert {p: found.get(p, p) for p in prints} == groups_of(prints, distance)


def test_thresholds_leave_no_pair_out(spark):
    import numpy as np

    for n in (10, 100_000, 10**10):
        both = np.full((64, 64), n / 4)
        np.fill_diagonal(both, n / 2)
        parts = choose_parts(n, both, 4)
        assert sum(t + 1 for _, t in parts) == 5
        bits = [b for group, _ in parts for b in group]
        assert len(bits) == len(set(bits))


def test_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long + " more"), (9, "other text of its own"), (None, long), (7, None), (8, ""), (8, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("root", F.lit(1))
    found = with_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == [(3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 9)]
    assert sorted(r.component_id for r in found if r.doc_id is None) == [3, 7]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert with_near_duplicates(docs.limit(0)).collect() == []
    assert keep_one_of_each(docs.limit(0)).collect() == []
