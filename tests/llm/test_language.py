"""Language identification on held-out documents made from small word lists."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import known_language
from keyfold.llm.language import identify_language, train_on, with_known_language

WORDS = {
    "en": "the of and with house water morning little through people should nothing which",
    "de": "der und nicht mit Häuser Wasser Morgen kleine durch Leute sollte nichts welche für",
    "fr": "le et avec maison eau matin petite à travers gens devrait rien laquelle été",
}


def test_held_out_accuracy_and_odd_texts(spark):
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(WORDS[lang].split(), k=pick.randint(8, 200))), lang) for i, lang in enumerate(pick.choices(list(WORDS), weights=[8, 1, 1], k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = train_on(docs.where("doc_id % 4 <> 2"), per_language=60)
    judged = identify_language(docs.where("doc_id % 4 = 2").withColumn("score", F.lit("old")), net)
    assert judged.where("lang_pred = lang").count() >= 0.97 * judged.count()
    assert judged.where("score between 0 and 1").count() == judged.count()

    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("é" * 300_000,), ("a",), ("日本",)], "text string").withColumn("lang_pred", F.lit(1))
    assert [r.lang_pred == "und" for r in identify_language(odd, net).collect()] == [True] * 3 + [False] * 3
    kept = with_known_language(odd, net)
    assert kept.columns == ["text", "lang_pred", "score"] and kept.count() == 3
    assert identify_language(odd.limit(0), net).collect() == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert train_on(docs) is None
    assert identify_language(docs, None).first().lang_pred == "und"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some text", None), (2, "日本", None), (3, "12 34 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, docs, "")
    assert kept.columns == [*docs.columns, "lang_pred", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_documents_stay_where_unknown_is_a_label(spark):
    # Made-up texts, half of them labelled "und" although they have letters.
    pick = random.Random(9)
    rows = [(i, " ".join(pick.choices(WORDS[("en", "de")[i % 2]].split(), k=40)), ("en", "und")[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, docs, "")
    assert kept.count() == 200 and kept.where("lang_pred = lang").count() >= 190
