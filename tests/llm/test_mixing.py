"""Mixing and sharding against their defining sums."""

import random
from collections import defaultdict

import pytest

from keyfold.llm.mixing import cyclic_weights, mix_sources, mixed_rows, targets
from keyfold.llm.sharding import assign_shards


def corpus(spark, n=600):
    pick = random.Random(2)
    rows = [(i, "\t ".join(["w"] * pick.randint(0, 40)), pick.choice(["a", "a", "a", "b", "é", None, "1", ""])) for i in range(n)]
    rows += [(1, rows[1][1], rows[1][2]), (None, "x y z", "b"), (None, None, "a"), (n, "w " * 9000, "b"), (n + 1, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_targets_share_what_is_cut_off():
    assert cyclic_weights(["b", None, "a", "é"]) == {"a": 5, "b": 2, "é": 1, None: 5}
    assert targets({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}
    assert targets({"a": 0, "b": 0}, {"a": 1, "b": 1}) == {"a": 0.0, "b": 0.0}
    assert targets({}, {}) == {}


def test_every_source_is_taken_to_its_budget(spark):
    docs = corpus(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(r.source_size == size[r.source] for r in rows)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(taken[s] == round(target[s]) for s in size)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7), bucket_words=1).collect()))


def test_the_mix_holds_the_words_taken(spark):
    docs = corpus(spark).withColumnRenamed("doc_id", "size").withColumnRenamed("size", "doc_id")
    taken = defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r.source] += r.taken
    mix = mixed_rows(docs)
    assert mix.columns == docs.columns
    words = defaultdict(int)
    for r in mix.collect():
        words[r.source] += len(r.text.split())
        assert r.text.count("\t") == 0 or "\t " in r.text
    assert words == {s: n for s, n in taken.items() if n}
    assert mixed_rows(docs.limit(0)).collect() == []


def test_shards_are_even_and_mixed(spark):
    docs = corpus(spark)
    rows = assign_shards(docs, 8).collect()
    slots, mixture, total = defaultdict(list), defaultdict(int), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
        total[r.source] += 1
    assert len(rows) == docs.count() and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(abs(mixture[shard, s] - total[s] / 8) <= 2 for shard in slots for s in total)
    assert sorted(map(str, rows)) == sorted(map(str, assign_shards(docs.repartition(3), 8).collect()))
    assert assign_shards(docs.limit(0)).collect() == []
    few = spark.createDataFrame([(i, "x", "a") for i in range(3)], docs.schema)
    assert [r.slot for r in assign_shards(few, 8).collect()] == [0, 0, 0]
