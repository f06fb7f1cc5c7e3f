"""From raw documents to training windows, in five stored stages.

Low-quality documents go, one document of each group of near copies stays,
personal data is masked, sources are mixed to their target weights, and the
result is packed into windows of tokens. Each stage works on all that the one
before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import mixing, near_duplicates, packing, personal_data, quality_classifier
from crashlens.llm.common import read_documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from the
    labelled ones among them, rejects."""
    model = quality_classifier.fit(docs, quality_classifier.quality_labels(spark, sf_dir))
    rows = docs.select(F.struct("*").alias("row"))
    return quality_classifier.score(rows, model, "row.text").where(F.col("score") >= quality_classifier.GOOD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its passages."""
    return near_duplicates.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their weights."""
    return mixing.mix(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into full windows, one row per piece."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
