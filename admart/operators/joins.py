"""Lookup joins with a size check before broadcasting.

A dimension is broadcast only when the raw files it is computed from are
proven small: the byte count of its input files bounds its rows, because a
dimension only filters, deduplicates and projects those rows.  Beyond the
bound the join is left to Spark's sort-merge join, where adaptive execution
splits a hot key's partition (skew join) instead of sending it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest on-disk input, in bytes, that a broadcast side may come from.
MAX_BROADCAST_INPUT_BYTES = 16 * 1024 * 1024


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files a DataFrame reads, from file metadata only.

    Returns None when the size cannot be established (no files, or no access
    to the Hadoop file system from this session).
    """
    files = df.inputFiles()
    if not files:
        return None
    try:
        spark = df.sparkSession
        jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        total = 0
        for f in files:
            path = jvm.org.apache.hadoop.fs.Path(f)
            total += path.getFileSystem(conf).getFileStatus(path).getLen()
        return total
    except Exception:
        return None


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_INPUT_BYTES) -> bool:
    """Whether ``df`` is computed from at most ``max_bytes`` of input files."""
    size = input_bytes(df)
    return size is not None and size <= max_bytes


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_INPUT_BYTES,
) -> DataFrame:
    """Join a large side to a dimension, broadcasting it only behind a size check."""
    right = F.broadcast(dim) if is_small(dim, max_bytes) else dim
    return df.join(right, on, how)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a total, a date span) to every row.

    ``one_row`` must be a global aggregate, so it holds exactly one row: the
    broadcast is bounded by construction and the join adds columns without
    multiplying rows.
    """
    return df.crossJoin(F.broadcast(one_row))
