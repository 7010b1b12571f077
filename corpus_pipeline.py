"""From raw documents to token files in five stages, each with all rows that the stage
before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.decontamination import decontaminate
from keyfold.llm.frames import table
from keyfold.llm.language import train_on, with_known_language
from keyfold.llm.mixing import mixed_rows
from keyfold.llm.sequences import read_documents, write_sequences
from keyfold.llm.simhash import keep_one_of_each
from keyfold.sources.workspace import new_work_folder, transient_scope


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their language and its score; those without a letter have none and go."""
    return with_known_language(docs, train_on(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words from the benchmark."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_rows(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' own list of documents, with where each one's ids start.  Documents
    are shuffled, so that those that the mix repeats don't follow themselves."""
    folder = new_work_folder(spark, "token-files")
    write_sequences(docs, folder, shuffle_seed=0)
    return read_documents(spark, folder).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixture", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each result is written to the shared work folder and read
    again as the next stage's documents.  Copies that a stage makes for its own work are
    removed when it is done; the stages' results stay."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_folder(spark, name.replace(" ", "-"))
        with transient_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
