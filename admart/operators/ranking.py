"""Limits, top-k and repeatable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.session import stored


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so a large group is cut to ``k`` rows per task first.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_name) <= k)


def limit_rows(df: DataFrame, n: int = 100, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Cap a result at ``n`` rows; with an order, the cut is repeatable (distributed top-n)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_rows(df: DataFrame, n: int, key: str, seed: str) -> DataFrame:
    """``n`` rows in a repeatable pseudo-random order: smallest MD5 of ``seed`` + key."""
    h = F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))
    return df.orderBy(h, F.col(key)).limit(n)


def distributed_rank(df: DataFrame, col: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """``1 +`` the number of rows with a strictly better ``col`` (ties share a rank).

    Computed without a single-task window: the distinct values are range
    partitioned in rank order and stored with their partition's number, each
    partition's row count becomes an offset (one small row per partition), and
    ranks inside a partition are cumulative counts there.  Equal values always
    fall in the same range partition, so ties never straddle a boundary.  NULL
    values rank last.
    """
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = stored(counts.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()), "ranks")
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    ranks = with_local.join(F.broadcast(offsets), "_pid").select(
        F.col(col).alias("_v"), (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out)
    )
    return df.join(ranks, df[col].eqNullSafe(ranks["_v"]), "left").drop("_v")
