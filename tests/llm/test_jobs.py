"""The ready-made corpus jobs against plain Python over one small made-up corpus."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from math import floor
from operator import mul

import pytest
import xxhash

from keyfold.llm import jobs
from keyfold.sources.workspace import new_work_folder

NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
pick = random.Random(11)
WORDS = ["".join(pick.choices("abcdefghijklmnoprstuvwy", k=pick.randrange(2, 9))) for _ in range(900)] + ["Übung", "日本", "Ever", "x1"]


def prose(n):
    return " ".join(pick.choices(WORDS, k=n))


PASSAGE, SHORT = prose(30), "only five words of text"
ITEMS = [("b", PASSAGE), ("a", SHORT), ("c", PASSAGE[: len(PASSAGE) * 2 // 3]), ("d", None), ("e", "!?")]
COPIED, LONG = prose(45), prose(400)
TEXTS = [prose(pick.randrange(1, 120)) for _ in range(50)]
TEXTS += [f"{prose(20)} {PASSAGE.upper()} {prose(20)}", f"{SHORT}, {prose(150)}", f"{prose(9)}\n{COPIED} {prose(9)}", f"{COPIED}\t{prose(7)} {COPIED}"]
TEXTS += [LONG, LONG + " tail", LONG.replace(" ", "  ").capitalize(), TEXTS[0], TEXTS[0], "na " * 90, "", " \n ", None, None, "12 34 !", "one"]
# Made-up credentials.
TEXTS += ['password = "hunter22/x" and api_key:abc123DEF', "AKIA" + "Q7" * 9 + " " + "0f3a" * 8, "Secret=short token: 'abcdefghij'"]
DOCS = [(i * 3 + 1, t, ("en", "de", None)[i % 3], ("web", "books", None, "Wiki")[i % 7 % 4], i) for i, t in enumerate(TEXTS)]
TEXT = {d[0]: d[1] or "" for d in DOCS}
URLS = ["http://Example.com/en/a", "https://www.example.com/en/?q", "https://a.www.example.com/en/b#x", "ftp://shop.net/es/1", "http://net/fr/", "http://notexample.com/en/", "no-scheme", None, ""]


@pytest.fixture(scope="module")
def corpus(spark):
    root = new_work_folder(spark, "test-corpus")
    vectors = [(i, [pick.gauss(0, 1) for _ in range(6)]) for i in range(150)] + [(200, None), (300, [float("nan")] * 6)]
    for name, rows, columns in [
        ("documents", DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", ITEMS, "item_id string, text string"),
        ("pages", list(enumerate(URLS)), "page_id long, url string"),
        ("embeddings", vectors, "vec_id long, embedding array<float>"),
    ]:
        spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(frame, *columns):
    found = [tuple(r) for r in frame.select(*columns).collect()]
    return sorted(found)


def digest(text):
    return sha256(text.encode()).hexdigest()


def grouped(linked):
    """Each document with the smallest id reachable over linked pairs."""
    root = {i: i for i in TEXT}
    pairs = [p for p in combinations(sorted(TEXT), 2) if linked(*p)]
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_mix_keeps_to_the_targets(spark, corpus):
    found = jobs.mix_sources_job(spark, corpus).collect()
    size = {i: len(NOT_BLANK.findall(t)) for i, t in TEXT.items()}
    assert {r.doc_id: r.size for r in found} == size and len(found) == len(size)
    source = {d[0]: d[3] for d in DOCS}
    names = sorted({s for s in source.values() if s is not None}) + [None]
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in names}
    weights, target = dict(zip(names, (5, 2, 1) * 2)), {}
    while len(target) < len(names):
        left, free = sum(sizes.values()) - sum(target.values()), [s for s in names if s not in target]
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        target |= over or share
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(size.values())
    assert rows(jobs.mix_sources_job(spark, corpus), "doc_id", "taken") == sorted((r.doc_id, r.taken) for r in found)


def test_benchmark_words(spark, corpus):
    windows = {}
    for item, text in ITEMS:
        words = WORD.findall((text or "").translate(CAPITALS))
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    want = []
    for doc, text in TEXT.items():
        words, hit, items = WORD.findall(text.translate(CAPITALS)), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= of
        want.append((doc, len(words), len(hit), len(items), digest(",".join(sorted(items))), 0 < len(hit) >= len(words) / 20))
    assert sum(w[5] for w in want) >= 1
    assert rows(jobs.benchmark_matches_job(spark, corpus), "*") == sorted(want)


def test_secrets_of_known_form(spark, corpus):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    want = []
    for doc, text in TEXT.items():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        counts = Counter(s[2] for s in spans)
        want.append((doc, *(counts[k] for k in kinds), digest(",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans)))))
    assert [sum(w[i] for w in want) for i in (1, 2, 3)] == [3, 1, 1]
    assert rows(jobs.find_secrets_job(spark, corpus), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want)


def test_vector_search(spark, corpus):
    vectors = {v: [floor(1024 * x) for x in e] for v, e in spark.read.parquet(f"{corpus}/embeddings.parquet").collect() if v < 200}
    want = []
    for query in (0, 100):
        scores = sorted((-sum(map(mul, vectors[query], e)), v) for v, e in vectors.items() if v != query)
        want += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:10], 1)]
    assert rows(jobs.top_inner_products_job(spark, corpus), "query_id", "rank", "vec_id", "score") == want


def test_shards(spark, corpus):
    found = jobs.assign_shards_job(spark, corpus).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in TEXT.items()}
    slots = {}
    for r in found:
        assert r.law == "rows" and r.grown_shard is None
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages(spark, corpus):
    found = jobs.identify_language_job(spark, corpus).collect()
    assert len(found) == len(TEXT)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in (("en", "de") if any(c.isalpha() for c in TEXT[r.doc_id]) else ("und",))


def shingles(text):
    words = NOT_BLANK.findall(text.translate(CAPITALS))
    return [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]


def test_near_duplicates(spark, corpus):
    prints = {}
    for doc, text in TEXT.items():
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles(text)]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = grouped(lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    want = sorted((i, f"{prints[i]:016x}", root[i]) for i in TEXT)
    assert rows(jobs.near_duplicates_job(spark, corpus), "doc_id", "fingerprint", "component_id") == want


def test_similar_documents(spark, corpus):
    sets = {i: set(shingles(t)) for i, t in TEXT.items()}
    root = grouped(lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0)
    assert len(set(root.values())) < len(root)
    found = rows(jobs.similar_documents_job(spark, corpus), "doc_id", "n_shingles", "component_id")
    assert found == sorted((i, len(sets[i]), root[i]) for i in TEXT)


def test_token_files(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want, start = [], 0
    for doc in sorted(TEXT):
        ids = [*tokenizer.encode(TEXT[doc], add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert rows(jobs.write_sequences_job(spark, corpus), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_url_rules(spark, corpus):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.judge_urls_job(spark, corpus).collect()}
    assert found[0] == ("example.com", "/en/a", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[2] == ("a.www.example.com", "/en/b", "www.example.com/en/", "allow")
    assert found[3] == ("shop.net", "/es/1", "net/es/", "block")
    assert found[4] == ("net", "/fr/", "net/fr/", "block")
    assert found[5] == ("notexample.com", "/en/", "com/", "allow")
    assert all(found[i] == ("", "", None, "allow") for i in (6, 7, 8))


def test_copied_passages(spark, corpus):
    seen, want = set(), []
    for doc in sorted(TEXT):
        words, gone = NOT_BLANK.findall(TEXT[doc]), set()
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                gone |= set(range(i, i + 20))
            seen.add(run)
        want.append((doc, len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert sum(w[2] > 0 for w in want) >= 5
    assert rows(jobs.remove_copied_passages_job(spark, corpus), "doc_id", "n_words", "n_removed", "kept_sha256") == want
