"""Prepare a corpus for language-model training, from raw documents to token ids.

Each stage works on the documents that the one before has kept and is written before the next one starts, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.llm.decontamination import contaminated, shared_words
from surgecast.llm.language import UNKNOWN, LanguageModel
from surgecast.llm.lexicon import Codec
from surgecast.llm.quality import quality_rules
from surgecast.llm.similarity import near_duplicates
from surgecast.llm.storage import stored

# A language that is less likely than this isn't taken for granted.
LEAST_LANGUAGE_SCORE = 0.3


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected ones, with all their columns."""
    return docs.join(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), F.col("doc_id") == F.col("rejected_id"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told."""
    found = LanguageModel(docs).predict(docs)
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds of their language and source."""
    return without(docs, quality_rules(docs).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def free_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return without(docs, shared_words(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where(contaminated()))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    return Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(docs)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
