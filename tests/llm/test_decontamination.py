"""Benchmark matches against a word-by-word search."""

import random
import re

from keyfold.llm.decontamination import benchmark_matches, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, window):
    result = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            sought = words(passage)
            for i in range(max(1, len(sought) - window + 1) if sought else 0):
                part = sought[i : i + window]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item)
        result.append((doc, len(own), len(hit), sorted(i for i in found if i is not None)))
    return sorted(result, key=str)


def made_up_tables():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Écu", "ß", "X9", "日本"]
    items = [(str(i), " ".join(pick.choices(vocabulary, k=pick.choice([1, 2, 5, 13, 20, 40])))) for i in range(12)]
    items += [("0", items[5][1]), (None, items[6][1] + " tail"), ("empty", ""), ("null", None), ("copy", items[7][1])]
    docs = []
    for doc in range(80):
        text = pick.choices(vocabulary, k=pick.randint(0, 50))
        if pick.random() < 0.6:
            part = (pick.choice(items)[1] or "").split()
            text[10:10] = part[pick.randint(0, 5) :]
        docs.append((doc, pick.choice([" ", ", ", "\n- "]).join(text)))
    return docs + [(None, items[7][1]), (3, None), (4, ""), (4, "y" * 100_000), (5, "w1 " * 30_000)], items


def test_hits_and_items(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = expected(docs, items, 13)
    for block in (1 << 20, 200):
        found = benchmark_matches(table, benchmark, block_characters=block).collect()
        got = [(r.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches} - {None})) for r in found]
        assert sorted(got, key=str) == want


def test_longest_match_and_its_places(spark):
    text = " ".join(f"a{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "before it " + text + " after", 7), (2, "clean text", 8)], "doc_id int, text string, n_hit int")
    benchmark = spark.createDataFrame([("x", "start " + text)], "item_id string, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {1: [("x", 2, 1, 40)], 2: []}
    assert [tuple(r) for r in decontaminate(docs, benchmark).collect()] == [(2, "clean text", 8)]
    assert decontaminate(docs, benchmark.limit(0)).count() == 2
    assert decontaminate(docs.limit(0), benchmark).count() == 0


def test_texts_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "7 " * 100_000), (2, "7 " * 12), (3, "8 7 7")], "doc_id int, text string")
    benchmark = spark.createDataFrame([("grid", "7 " * 1000), ("row", "7 7")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, [tuple(m) for m in r.matches]) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {
        1: (100_000, 100_000, [("grid", 0, 0, 13), ("row", 0, 0, 2)]),
        2: (12, 12, [("row", 0, 0, 2)]),
        3: (3, 2, [("row", 1, 0, 2)]),
    }
