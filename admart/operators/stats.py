"""Exact medians, including medians over buckets that have no rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out: str = "median") -> DataFrame:
    """Exact median per group (even count: mean of the two middle values), as a double."""
    agg = F.percentile(F.col(value_col), F.lit(0.5)).cast("double").alias(out)
    return df.groupBy(*group_cols).agg(agg) if group_cols else df.agg(agg)


def with_median_with_zeros(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    slots: Column,
    out: str = "median",
) -> DataFrame:
    """Add each group's exact median over ``slots`` buckets, empty buckets counting 0.

    ``counts`` holds one row per non-empty (group, bucket).  Rather than
    materialising every empty bucket, the zeros are accounted for by
    position: with ``z`` empty buckets, sorted position ``p`` holds 0 when
    ``p < z`` and otherwise the ``(p - z + 1)``-th smallest count.  Both
    windows share one partitioning of the group columns (one shuffle); a
    group has at most one row per bucket in range, so no window grows with
    the event volume.
    """
    ordered = Window.partitionBy(*group_cols).orderBy(F.col(value_col).asc())
    whole = Window.partitionBy(*group_cols)
    d = slots.cast("long")
    ranked = counts.withColumns(
        {
            "_r": F.row_number().over(ordered),
            "_z": d - F.count(F.lit(1)).over(whole),
            "_lo": F.floor((d - 1) / 2).cast("long"),
            "_hi": F.floor(d / 2).cast("long"),
        }
    )

    def at(pos: str) -> Column:
        picked = F.max(F.when(F.col("_r") == F.col(pos) - F.col("_z") + 1, F.col(value_col))).over(whole)
        return F.when(F.col(pos) < F.col("_z"), F.lit(0.0)).otherwise(picked.cast("double"))

    return ranked.withColumn(out, (at("_lo") + at("_hi")) / 2.0).drop("_r", "_z", "_lo", "_hi")
