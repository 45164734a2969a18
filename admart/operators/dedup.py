"""Newest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tiebreak_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ascending: bool = False):
    """Order columns: ``order_by`` first, then every other column in table order.

    Ties on ``order_by`` go to the row whose remaining columns are greatest
    (``ascending=False``) or least, with NULL lowest either way.  Rows equal
    on every column are exact repeats, so any of them is the same winner.
    """
    rest = [c for c in df.columns if c not in set(keys) | set(order_by)]
    cols = [*order_by, *rest]
    if ascending:
        return [F.col(c).asc_nulls_first() for c in cols]
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ascending: bool = False,
) -> DataFrame:
    """Keep one row per key: the newest by ``order_by`` (oldest if ``ascending``).

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a key with very many copies is cut to one row per
    map task before it is moved: a hot key never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*tiebreak_order(df, keys, order_by, ascending))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
