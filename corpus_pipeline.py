"""From raw documents to token sequences for training, in five stages.

Each stage takes all that the one before kept, and is stored before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.decontamination import without_benchmark_texts
from fleetpulse.llm.near_duplicates import without_near_duplicates
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.personal import mask_documents, train_tagger
from fleetpulse.llm.quality import good_documents
from fleetpulse.llm.tables import kept, table

NEAR_COPY_WORDS = 6
NEAR_COPY_PERCENT = 65
"""A document with so many words and this share of a benchmark text close together holds a changed copy of it.
Rare words count for more than common ones."""


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents, and take out template lines."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark text, with or without changed words."""
    return without_benchmark_texts(docs, table(spark, sf_dir, "benchmark"), NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, payment cards and phone numbers."""
    return mask_documents(docs, train_tagger(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
