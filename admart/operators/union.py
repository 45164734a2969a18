"""Concatenating load segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_segments(*dfs: DataFrame) -> DataFrame:
    """Concatenate segments by column name, keeping duplicates (no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), dfs)
