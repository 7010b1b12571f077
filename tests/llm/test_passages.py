"""Passage removal against a direct reading of its rule."""

import random

from keyfold.llm.passages import _BLOCK_ROW, _index_rows, _keyed, common_phrases, remove_copied_passages


def kept_words(rows, window):
    """Words outside all runs that start earlier; every run is compared with every other."""
    runs = {}
    for doc, text in rows:
        words = (text or "").split()
        for start in range(len(words) - window + 1):
            runs.setdefault(tuple(words[start : start + window]), []).append((float("inf") if doc is None else doc, start))
    kept = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for start in range(len(words) - window + 1):
            place = (float("inf") if doc is None else doc, start)
            if min(runs[tuple(words[start : start + window])]) < place:
                gone.update(range(start, start + window))
        kept.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(kept, key=str)


def test_repeated_passages_of_made_up_documents(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["é", "ß", "日本"]
    passages = [[pick.choice(words) for _ in range(pick.randint(5, 60))] for _ in range(12)]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(pick.randint(0, 5)):
            text += pick.choice(passages) if pick.random() < 0.5 else [pick.choice(words) for _ in range(pick.randint(1, 30))]
        rows.append((doc, pick.choice([" ", "\n", " \t "]).join(text)))
    rows += [(7, rows[7][1]), (9, rows[8][1]), (None, rows[3][1]), (None, None), (500, None), (501, ""), (502, "a " * 3000), (503, "x" * 200_000)]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_copied_passages(docs, window=20, seed=8).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=str) == kept_words(rows, 20)


def test_other_columns_stay_and_empty_tables_work(spark):
    schema = "doc_id long, text string, doc string, spans int, n_words string"
    one = spark.createDataFrame([(1, "a b", "x", 2, "old")], schema)
    row = remove_copied_passages(one).first().asDict()
    assert row == {"doc_id": 1, "text": "a b", "doc": "x", "spans": 2, "n_words": 2, "n_removed": 0, "kept_text": "a b"}
    assert remove_copied_passages(one.limit(0)).collect() == []


def test_a_line_in_many_documents_fills_no_block(spark):
    pick = random.Random(8)
    line = " ".join(f"l{i}" for i in range(10))

    def text(doc):
        words = [f"w{pick.randrange(10**6)}" for _ in range(60)]
        return " ".join([*words[:30], line, *words[30:]] if doc % 3 == 0 else words)

    docs = spark.createDataFrame([(d, text(d)) for d in range(6000)], "doc_id long, text string").repartition(3)
    keyed = _keyed(docs, "doc_id", "text")
    common = common_phrases(keyed, 20, 8, 800)
    assert 1 <= len(common) <= 3
    rows = keyed.mapInArrow(_index_rows(20, 8, 40, common), _BLOCK_ROW).selectExpr("block", "length(hashes) / 8 as n")
    sizes = sorted(r[1] for r in rows.groupBy("block").agg({"n": "sum"}).collect())
    assert len(sizes) == 40 and sizes[-1] < 1.5 * sizes[20]
