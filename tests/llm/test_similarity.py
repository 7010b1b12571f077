"""Similar documents against a comparison of all pairs, on made-up texts."""

import random
from itertools import combinations

import numpy as np

from keyfold.llm.similarity import _may_hold, choose_matches, key_filter, with_similar_documents


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def _expected(rows):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted(((doc, len(sets[i]), least.get(find(i))) for i, (doc, _) in enumerate(rows)), key=str)


def _edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10**6)}"
    return " ".join(words)


def _made_up_texts(seed):
    """Unrelated texts, groups of copies with few or many edits, chains of edits, shared
    passages, short and empty texts."""
    pick = random.Random(seed)
    word = lambda: f"w{int(pick.paretovariate(0.7)) % 4000}"
    texts = [" ".join(word() for _ in range(pick.randrange(1, 120))) for _ in range(150)]
    base = [word() for _ in range(150)]
    texts += [_edited(pick, base, pick.randrange(0, 12)) for _ in range(120)]
    chain = [word() for _ in range(100)]
    for _ in range(25):
        chain = _edited(pick, chain, 2).split()
        texts.append(" ".join(chain))
    passage = " ".join(word() for _ in range(40))
    texts += [f"{passage} {' '.join(word() for _ in range(pick.randrange(0, 30)))}" for _ in range(60)]
    texts += [texts[3], texts[3].upper(), "A b", "a\tB ", "a b c", None, None, "", " \n", "x", "é É", "É É"]
    pick.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    for seed in (1, 2):
        rows = list(enumerate(_made_up_texts(seed)))
        rows += [(None, rows[5][1]), (7, rows[7][1]), (7, rows[7][1]), (None, "only without an id, like no other text here")]
        frame = spark.createDataFrame([(d, t, "a", 1) for d, t in rows], "doc_id long, text string, key string, n int").repartition(5)
        got = sorted((tuple(r) for r in with_similar_documents(frame).collect()), key=str)
        assert got == _expected(rows)


def test_no_documents(spark):
    assert with_similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_prefixes_ask_for_more_matches():
    rare = np.array([1] * 100)
    assert choose_matches(rare, 85) == 1
    crowded = np.array([500] * 100)
    assert choose_matches(crowded, 85) > 1
    assert choose_matches(np.array([9]), 1) == 1


def test_key_filter_holds_every_key(spark):
    keys = [-(1 << 63), -1, 0, 1, (1 << 63) - 1, *[random.Random(i).getrandbits(63) for i in range(3000)]]
    held = key_filter(spark.createDataFrame([(k,) for k in keys], "key long"))
    assert all(_may_hold(held, k) for k in keys)
    others = [random.Random(-i).getrandbits(63) - (1 << 62) for i in range(4000, 6000)]
    assert sum(_may_hold(held, k) for k in others) < 400
