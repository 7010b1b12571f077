"""All stages of the corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from keyfold.llm.frames import table
from keyfold.sources.workspace import new_work_folder


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    pick = random.Random(4)
    passage = " ".join(f"question{i}" for i in range(40))

    def text(words=80):
        return " ".join(f"{pick.choice('abcdefgh')}{pick.randrange(10**6)}" for _ in range(words))

    clean = [(i, text(), ("en", "und", None)[i % 3], "web" if i % 4 else "books") for i in range(120)]
    copies = [(200 + i, clean[i][1], "en", "web") for i in range(10)]
    marked = [(300 + i, f"{text(40)} {passage}", "en", "web") for i in range(5)]
    odd = [(400, "12 34", "en", "web"), (401, None, "en", "web"), (402, "", None, None)]
    root = new_work_folder(spark, "test-pipeline")
    docs = spark.createDataFrame([*clean, *copies, *marked, *odd], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")

    docs, kept = table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = new_work_folder(spark, "test-stage")
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
        assert {"doc_id", "text", "lang", "source"} <= set(docs.columns)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    own = {r[0] for r in clean}
    assert kept["language"] == own | {r[0] for r in copies + marked}
    assert kept["near duplicates"] == own | {r[0] for r in marked}
    assert kept["benchmark"] == own
    assert kept["mixture"] <= own

    mixed = sorted(r.doc_id for r in docs.select("doc_id").collect())
    written = corpus_pipeline.run(spark, root).orderBy("start").collect()
    ids = [r.doc_id for r in written]
    assert sorted(ids) == mixed and len(ids) > len(set(ids))  # the smaller source is repeated
    assert sum(a == b for a, b in zip(ids, ids[1:])) < len(ids) / 10
    assert [r.start for r in written[1:]] == [r.start + r.n_tokens for r in written[:-1]]
