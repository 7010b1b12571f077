"""Ready-made corpus jobs over a folder of tables: ``documents`` (doc_id, text, lang,
source), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings``
(vec_id, embedding), one Parquet dataset each.  They return ids, counts and digests, so
that results of different runs and machines can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.decontamination import benchmark_matches, is_contaminated
from keyfold.llm.frames import staged, table
from keyfold.llm.language import identify_language, train_on
from keyfold.llm.mixing import mix_sources
from keyfold.llm.passages import remove_copied_passages
from keyfold.llm.search import quantised, top_inner_products
from keyfold.llm.secrets import find_secrets
from keyfold.llm.sequences import read_documents, write_sequences
from keyfold.llm.sharding import assign_shards
from keyfold.llm.simhash import fingerprint_column, with_groups
from keyfold.llm.similarity import with_similar_documents
from keyfold.llm.urls import judge_urls
from keyfold.sources.workspace import new_work_folder

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words a 5 : 2 : 1 mix of the sources takes of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of the benchmark."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def find_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def top_inner_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = quantised(table(spark, root, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def assign_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equal row counts and the same mixture of sources."""
    docs = table(spark, root, "documents").select(
        "doc_id",
        "text",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
    # The text is not among the results, so it isn't shuffled.
    return assign_shards(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by a network that learns from three quarters of the
    labelled documents; ``held_out`` marks the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    net = train_on(docs.where(~held_out))
    judged = identify_language(docs.select("doc_id", "text"), net)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    prints = table(spark, root, "documents").select("doc_id", fingerprint_column("text").alias("fingerprint"))
    groups = with_groups(prints)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def write_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids as read back from the token files written for the corpus."""
    folder = new_work_folder(spark, "token-files")
    write_sequences(table(spark, root, "documents"), folder)
    return read_documents(spark, folder).withColumnRenamed("id", "doc_id")


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def remove_copied_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document outside 20-word passages that occur earlier."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    cleaned = remove_copied_passages(docs)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    return with_similar_documents(table(spark, root, "documents"))
