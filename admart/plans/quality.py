"""The declared data tests, raw-data checks and the quality dashboard summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.checks import check_relationships, failure_counts, unique_failures
from admart.plans import audits

FLAG_VALUES = (0, 1)

# The declared tests: model -> (unique key, not-null columns, accepted 0/1 flag columns).
DECLARED_TESTS = {
    "stg_ad_events": ("event_id", ["event_id", "event_timestamp"], ["is_filled"]),
    "stg_publishers": ("publisher_id", ["publisher_id", "publisher_name"], []),
    "dim_publishers": ("publisher_id", ["publisher_id", "publisher_name"], []),
    "stg_campaigns": ("campaign_id", ["campaign_id", "advertiser_id"], []),
    "stg_ad_units": ("ad_unit_id", ["ad_unit_id", "publisher_id"], ["is_active"]),
    "fct_ad_events_daily": ("unique_key", ["unique_key", "date"], []),
}


def model_tests(df: DataFrame, model: str) -> DataFrame:
    """The declared tests of one model: ``(model, column_name, check, failures)``."""
    key, not_null, flags = DECLARED_TESTS[model]
    counts = failure_counts(df, model, not_null, {c: FLAG_VALUES for c in flags})
    return unique_failures(df, model, key).unionByName(counts)


def data_test_suite(models: dict[str, DataFrame]) -> DataFrame:
    """All twenty declared tests over the given models (name -> DataFrame)."""
    parts = [model_tests(models[m], m) for m in DECLARED_TESTS if m in models]
    return reduce(DataFrame.unionByName, parts)


def check_not_null_raw(raw_events: DataFrame) -> DataFrame:
    """NULL count of every raw event column, in one scan."""
    row = raw_events.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in raw_events.columns])
    return row.unpivot([], raw_events.columns, "column_name", "null_rows")


def check_accepted_flags(stg_events: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Flag values outside 0 and 1 in staged ``is_filled`` and ``is_active``."""

    def outside(df: DataFrame, model: str, col: str) -> DataFrame:
        return (
            df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*FLAG_VALUES))
            .groupBy(F.col(col).cast("long").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "rows")
        )

    return outside(stg_events, "stg_ad_events", "is_filled").unionByName(
        outside(stg_units, "stg_ad_units", "is_active")
    )


def check_publisher_relationships(stg_events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Publisher ids of staged events missing from the publisher dimension."""
    by_publisher = stg_events.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return check_relationships(by_publisher, "publisher_id", dim_pubs, "publisher_id")


def check_revenue_rules(stg_events: DataFrame) -> DataFrame:
    """Events with negative revenue, or revenue on an event that is not filled."""
    rev, filled = F.col("revenue_usd"), F.col("is_filled")
    broken = (rev < 0) | ((filled != 1) & (rev != 0))
    return stg_events.filter(broken).select(
        "event_id",
        "is_filled",
        "revenue_usd",
        F.when(rev < 0, F.lit("negative_revenue")).otherwise(F.lit("unfilled_with_revenue")).alias("rule"),
    )


def duplicate_keys(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring more than once per model: ``(model, column_name, key_value, occurrences)``."""
    parts = []
    for model, (df, key) in models.items():
        dup = (
            df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        parts.append(
            dup.select(F.lit(model).alias("model"), F.lit(key).alias("column_name"), "key_value", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def count_rows(name: str, df: DataFrame) -> DataFrame:
    """``(check_name, findings)``: how many rows a check returns."""
    return df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")


def data_quality_summary(models, as_of: str) -> DataFrame:
    """One row per audit with its number of findings (0 when it finds nothing)."""
    raw = models.raw.events
    ev = models.stg_events
    findings = {
        "audit_redeliveries": audits.audit_redeliveries(raw),
        "audit_case_variants": audits.audit_case_variants(raw),
        "audit_future_events": audits.audit_future_events(raw, as_of),
        "audit_negative_revenue": audits.audit_negative_revenue(ev),
        "audit_orphan_campaigns": audits.audit_orphan_campaigns(ev, models.stg_campaigns),
        "audit_traffic_bursts": audits.audit_traffic_bursts(ev),
        "audit_ad_unit_owner": audits.audit_ad_unit_owner(ev, models.stg_ad_units),
        "audit_domain_mismatch": audits.audit_domain_mismatch(ev, models.dim_publishers),
        "audit_advertiser_mismatch": audits.audit_advertiser_mismatch(ev, models.stg_campaigns),
        "audit_out_of_flight": audits.audit_out_of_flight(ev, models.stg_campaigns),
        "audit_off_target": audits.audit_off_target(ev, models.dim_campaigns),
        "audit_inactive_units": audits.audit_inactive_units(ev, models.stg_ad_units),
        "check_relationships": check_publisher_relationships(ev, models.dim_publishers),
    }
    return reduce(DataFrame.unionByName, [count_rows(n, df) for n, df in findings.items()])
