"""Data tests.  Each returns its violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Non-NULL values outside ``values``, with how many rows hold each."""
    allowed = list(values)
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(allowed))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with ``key``."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that break a custom rule (a rule evaluating to NULL is not broken)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))


def failure_counts(
    df: DataFrame,
    model: str,
    not_null: Sequence[str] = (),
    accepted: dict[str, Sequence] | None = None,
) -> DataFrame:
    """Not-null and accepted-values failures of one model in a single scan.

    Returns ``(model, column_name, check, failures)`` rows.
    """
    accepted = accepted or {}
    aggs, labels = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()))
        labels.append((c, "not_null"))
    for c, values in accepted.items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
        labels.append((c, "accepted_values"))
    row = df.agg(*[a.cast("long").alias(f"_f{i}") for i, a in enumerate(aggs)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(c).alias("column_name"),
                    F.lit(check).alias("check"),
                    F.col(f"_f{i}").alias("failures"),
                )
                for i, (c, check) in enumerate(labels)
            ]
        )
    )
    return row.select(stacked.alias("t")).select("t.*")


def unique_failures(df: DataFrame, model: str, col: str) -> DataFrame:
    """``(model, column_name, 'unique', failures)``: distinct values occurring more than once."""
    return check_unique(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("unique").alias("check"), "failures"
    )
