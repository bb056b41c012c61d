"""Prepares a document corpus for training, stage by stage.

Poor documents go, first by a learnt score and then by rules; one of each group
of near copies stays; the sources are mixed to their target weights; the mix is
encoded as piece ids. Every stage is written as Parquet and read again, so a
run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlake.llm import mixing, near_copies, piece_codec, quality_classifier, quality_rules
from cellarlake.llm.jobs import read, tokenizer_file
from cellarlake.session import new_run_dir


def keep_good_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    machine = quality_classifier.train_quality(docs, read(spark, folder, "labels"))
    scored = quality_classifier.with_quality_scores(docs, machine)
    # Without a classifier there is nothing to reject a document by.
    return scored.where(F.lit(machine is None) | (F.col("score") >= 0.7)).select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # Few bad examples are left in ``docs``, so all documents are learnt from.
    field = quality_rules.train_line_field(
        read(spark, folder, "documents"), read(spark, folder, "labels"))
    return quality_rules.with_quality_rules(docs, field).where("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.drop_near_copies(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    mixed = mixing.mix_sources(docs)
    return mixing.in_random_order(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return piece_codec.with_piece_ids(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_scores),
    ("quality rules", keep_by_rules),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    place = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
