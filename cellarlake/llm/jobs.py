"""The operators as jobs over a folder of tables.

Each takes the session and the folder, which holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Tokenizer
files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (copy_index, html_text, mixing, near_copies, piece_codec, quality_classifier,
               quality_rules, sharding, term_divergence, token_counts, toxicity, vector_search)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.document_token_counts(
        read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return html_text.page_main_text(read(spark, folder, "pages"))


def pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    return piece_codec.document_pieces(
        read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.document_quality_rules(
        read(spark, folder, "documents"), read(spark, folder, "labels"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_classifier.document_quality(
        read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies.near_copy_groups(read(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.document_toxicity(
        read(spark, folder, "documents"), read(spark, folder, "labels"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    return vector_search.nearest_vectors(
        read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.document_mixture(read(spark, folder, "documents"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.document_shards(read(spark, folder, "documents"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    return copy_index.exact_copies(read(spark, folder, "documents"))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    return term_divergence.source_divergence(read(spark, folder, "documents"))
