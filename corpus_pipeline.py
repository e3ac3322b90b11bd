"""From raw documents to packed training sequences.

Every stage works on what the one before it kept, and its result is written
as Parquet before the next one reads it, so that a stage is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignstar.llm import jobs
from campaignstar.sources.storage import store
from campaignstar.sources.tables import load_table

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("language", jobs.with_language),
    ("exact-duplicates", jobs.without_exact_duplicates),
    ("near-duplicates", jobs.without_near_duplicates),
    ("packing", jobs.into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
