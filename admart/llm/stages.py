"""Stages of a corpus pipeline: each takes and returns documents.

All of them take ``(spark, docs, location)``.  Columns of the documents pass
through unchanged, whatever their names; NULL texts count as empty, and an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.decontamination import without_passages
from admart.llm.language_id import UNDETERMINED, predict_language, train_language_filter
from admart.llm.mixing import in_turn, mix_sources
from admart.llm.sharding import fit_shard_tree
from admart.llm.simhash import near_duplicate_groups

# A text with a smaller share of n-grams known to its best language is in none of them.
MIN_LANGUAGE_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep texts in one of the languages that the documents' own labels teach; all, if there are no labels."""
    model = train_language_filter(docs)
    if not model.languages:
        return docs
    found = predict_language(spark, model, F.col("text"))
    return docs.withColumn("_l", found).filter((F.col("_l.lang") != UNDETERMINED) & (F.col("_l.score") >= MIN_LANGUAGE_SCORE)).drop("_l")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of rows alike in id and text, one."""
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs, row, shingle=4, max_bits=4)
    first = groups.filter(F.col("key").eqNullSafe(F.col("component"))).select(F.to_json("key").alias("_row"))
    return docs.withColumn("_row", F.to_json(row)).join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or nearly so."""
    return without_passages(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat documents so that sources reach their targets; a document that the mix takes twice comes twice."""
    mixed = mix_sources(docs.select(F.struct("*").alias("_doc"), "text", "source", "doc_id"), in_turn(3, 1, 2), share=1.5)
    return mixed.filter("copies > 0").select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_doc.*")


def in_shards(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Add each document's ``shard``, of sixteen with nearly equal bytes."""
    return fit_shard_tree(docs, shards=16).assign(docs)
