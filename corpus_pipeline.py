"""The corpus pipeline: from raw documents to deduplicated, clean, mixed and sharded training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admart.llm import stages
from admart.session import stored

STAGES = [
    ("language", stages.in_known_language),
    ("near duplicates", stages.without_near_duplicates),
    ("benchmark decontamination", stages.without_benchmark_passages),
    ("mixing", stages.mixed_to_weights),
    ("sharding", stages.in_shards),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Run every stage over the documents in ``location``; each stage's rows are stored before the next reads them."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
