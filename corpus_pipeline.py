"""Cleaning and mixing a text corpus, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to the shared checkpoint folder and read back, so a lost executor never
repeats an earlier stage. The last stage turns the clean documents into a mix.

Defined cases: documents with a null or empty text, or one without a letter, go in the
first stage; of repeated rows one stays; null ids and sources are values like any other;
an empty table gives an empty mix; other columns are kept, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelens.llm.decontamination import drop_contaminated
from lakelens.llm.language import drop_unidentified
from lakelens.llm.mixing import mixed_documents
from lakelens.llm.near_duplicates import drop_near_duplicates
from lakelens.llm.secrets import redact_secrets
from lakelens.session import fresh_folder
from lakelens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no recognisable language."""
    return drop_unidentified(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside texts; all documents stay."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each clean document once per pass that reads it, with the
    number of words to read; documents that no pass reads are left out."""
    return mixed_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", join_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
