"""From raw documents to training sequences, in four stages.

Each stage works on all that the one before it kept; its result is written to the
session's shared folder and read again, so that a lost executor costs no earlier
stage. Run it with ``run(spark, folder)``, where ``folder`` holds
``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quintet.llm import packing, quality_rules, resampling, simhash
from quintet.llm.queries import word_vocabulary
from quintet.llm.stored import stored


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that aren't running text, and documents that lose too much by it."""
    return quality_rules.cleaned_documents(docs, length_col="n_chars")


def select(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that resemble those labelled as good, judged by all raw documents."""
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    return resampling.selected_rows(docs, spark.read.parquet(f"{folder}/labels.parquet"), raw)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=3)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.pack_documents(packing.token_counts(docs, word_vocabulary()))


STAGES = [
    ("quality rules", clean),
    ("quality classifier", select),
    ("near duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
