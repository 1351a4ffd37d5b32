"""The corpus operators over the tables of one folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quintet.llm import (
    bpe, collocations, grid_join, html_text, language_id, lattice_lm, packing, quality_rules, resampling, sharding, simhash,
    target_sampling, token_store,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first cleaning for every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The size-bounded shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents"), max_bytes=32 << 20)


def word_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), word_vocabulary())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a binary token store."""
    return token_store.stored_token_digests(_table(spark, folder, "documents"), word_vocabulary())


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    return resampling.select_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and position of every document."""
    return packing.pack_documents(packing.token_counts(_table(spark, folder, "documents"), word_vocabulary()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return grid_join.link_vectors(_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word counts and under the lattice."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_lm.score_documents(_table(spark, folder, "documents"), vocabulary)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts."""
    return target_sampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
