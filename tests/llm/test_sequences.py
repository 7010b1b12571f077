"""Token files against encoding every text by itself."""

import json
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyfold.llm.sequences import Encoder, open_tokens, read_documents, write_sequences
from keyfold.llm.vocabulary import read_vocabulary
from keyfold.sources.workspace import new_work_folder

DEFINITION = read_vocabulary("byte_bpe_50k.json")
PLAIN = Tokenizer.from_str(DEFINITION.decode())
ENCODER = Encoder(DEFINITION, most_pieces=300)
PARTS = st.sampled_from([" ", "  ", "\n", " \n ", "\t", "\xa0", " ", "\x85", "\x1d", "a", "It's", "'ll", "12", "é", "日本", "...", "<|endoftext|>", "Ġ", "🙂", "́"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)), max_size=5))
def test_pieces_give_the_same_ids_as_whole_texts(texts):
    ids, counts = ENCODER.encode(texts, 2)
    want = [[*PLAIN.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == [i for line in want for i in line]
    assert counts.tolist() == [len(line) for line in want]


def merging_blanks() -> bytes:
    """The byte-level vocabulary with tokens of two blanks and of a line end and a blank."""
    parts = json.loads(DEFINITION)
    model = parts["model"]
    as_pair = isinstance(model["merges"][0], list)
    for left, right in (("Ġ", "Ġ"), ("Ċ", "Ġ")):
        if left + right not in model["vocab"]:
            model["vocab"][left + right] = max(model["vocab"].values()) + 1
            model["merges"].append([left, right] if as_pair else f"{left} {right}")
    return json.dumps(parts).encode()


def test_vocabularies_that_merge_blanks():
    definition = merging_blanks()
    plain, encoder = Tokenizer.from_str(definition.decode()), Encoder(definition)
    parts = ["a", " ", "  ", "\n", "\t", "12", "."]
    pick = random.Random(3)
    texts = ["a  ", "  ", "a\n ", *["".join(pick.choices(parts, k=pick.randint(1, 7))) for _ in range(3000)]]
    assert len(plain.encode("a  ", add_special_tokens=False).ids) == 2
    for text in texts:
        assert encoder.encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_other_tokenizers_encode_whole_texts(name):
    definition = read_vocabulary(name)
    plain = Tokenizer.from_str(definition.decode())
    text = "Some  words, and\nmore of them"
    assert Encoder(definition).encode([text], 2)[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_documents_survive_the_files(spark):
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(["one", "Two,", "thr33", "é\n"], k=pick.randint(0, 400))), i) for i in range(200)]
    rows += [(5, "again"), (None, "no id"), (300, None), (301, ""), (302, "long " * 20_000)]
    rows = [(*r, 0)[:3] for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").repartition(4)
    folder = new_work_folder(spark, "test-tokens")
    write_sequences(docs, folder, length=64)
    found = sorted(map(tuple, read_documents(spark, folder).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == [*sorted(r[0] for r in rows if r[0] is not None), None]
    at, want = 0, []
    for doc, start, n, _ in found:
        assert start == at
        at += n
    for doc, text, _ in rows:
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((str(doc), len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((str(d), n, c) for d, _, n, c in found) == sorted(want)
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    stored = 0
    for file in manifest:
        tokens = open_tokens(folder, file.tokens_file)
        for number in range(tokens.num_record_batches):
            batch = tokens.get_batch(number)
            assert batch.column("ids").type.list_size == 64
            stored += sum(batch.column("mask").flatten().to_pylist())
    assert stored == at


def test_an_empty_table_makes_no_files(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = new_work_folder(spark, "test-tokens")
    write_sequences(docs, folder)
    assert read_documents(spark, folder).collect() == []
