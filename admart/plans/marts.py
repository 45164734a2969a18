"""Marts: dimensions and the daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.cleaning import FACT_KEY_PARTS, UNKNOWN, fill_unknown, split_list, surrogate_key
from admart.functions.metrics import event_measures
from admart.operators.joins import lookup_join
from admart.sources.schemas import FACT_COLUMNS, FACT_DIMENSIONS, FACT_MEASURES

PUBLISHER_DIM_COLUMNS = [
    "publisher_id",
    "publisher_name",
    "publisher_category",
    "primary_domain",
    "account_manager",
    "country_code",
    "created_at",
    "updated_at",
]


def dim_publishers(stg_publishers: DataFrame) -> DataFrame:
    """The publisher dimension: the staged publishers' eight columns unchanged."""
    return stg_publishers.select(*PUBLISHER_DIM_COLUMNS)


def dim_campaigns(stg_campaigns: DataFrame) -> DataFrame:
    """Campaign dimension with the targeting lists split into arrays."""
    return stg_campaigns.select(
        "campaign_id",
        "campaign_name",
        "advertiser_id",
        "advertiser_name",
        "campaign_start_date",
        "campaign_end_date",
        "campaign_budget_usd",
        "campaign_status",
        split_list("targeting_device_types").alias("targeting_device_types"),
        split_list("targeting_countries").alias("targeting_countries"),
        "created_at",
    )


def dim_ad_units(stg_ad_units: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Ad units with their owning publisher's name and category (NULL when unknown)."""
    names = dim_pubs.select("publisher_id", "publisher_name", "publisher_category")
    return lookup_join(stg_ad_units, names, "publisher_id", "left").select(
        *stg_ad_units.columns, "publisher_name", "publisher_category"
    )


def with_publisher_names(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Staged events with publisher name (``unknown`` when absent) and category (NULL when absent)."""
    names = dim_pubs.select(
        F.col("publisher_id").alias("_pid"),
        F.col("publisher_name").alias("_pname"),
        F.col("publisher_category").alias("_pcat"),
    )
    joined = lookup_join(events, names, F.col("publisher_id") == F.col("_pid"), "left")
    return joined.withColumns(
        {
            "publisher_name": F.coalesce(F.col("_pname"), F.lit(UNKNOWN)),
            "publisher_category": F.col("_pcat"),
        }
    ).drop("_pid", "_pname", "_pcat")


def with_historical_names(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Staged events with the publisher name and category in force at the event's time.

    An as-of join on version intervals ``[valid_from, valid_to)``: an
    equi-join on publisher id with a range condition, where a publisher has
    only a handful of versions.  No version in force gives ``unknown`` and a
    NULL category, as for an unknown publisher.
    """
    v = versions.select(
        F.col("publisher_id").alias("_pid"),
        F.col("publisher_name").alias("_pname"),
        F.col("publisher_category").alias("_pcat"),
        "valid_from",
        "valid_to",
    )
    ts = F.col("event_timestamp")
    cond = (
        (F.col("publisher_id") == F.col("_pid"))
        & (ts >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    )
    joined = lookup_join(events, v, cond, "left")
    return joined.withColumns(
        {"publisher_name": F.coalesce(F.col("_pname"), F.lit(UNKNOWN)), "publisher_category": F.col("_pcat")}
    ).drop("_pid", "_pname", "_pcat", "valid_from", "valid_to")


def fact_daily_as_of_names(events: DataFrame, versions: DataFrame) -> DataFrame:
    """The daily fact with each event under the publisher name in force when it happened."""
    named = with_historical_names(events, versions).withColumns(fill_unknown()).withColumns(
        {"date": F.col("event_date"), "month": F.col("event_month")}
    )
    grouped = named.groupBy(*FACT_DIMENSIONS).agg(*event_measures())
    return grouped.withColumn("unique_key", surrogate_key(FACT_KEY_PARTS)).select(*FACT_COLUMNS)


def fact_grain(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Staged events with the fact's grain columns formed exactly as the fact forms them."""
    named = with_publisher_names(events, dim_pubs)
    return named.withColumns(fill_unknown()).withColumns(
        {"date": F.col("event_date"), "month": F.col("event_month")}
    )


def fact_daily(events: DataFrame, dim_pubs: DataFrame, parts_per_date: int | None = None) -> DataFrame:
    """The daily fact: staged events grouped at the reporting grain.

    The publisher lookup is joined first and the events are aggregated once on
    the final grain (all measures add up), so there is a single shuffle, with
    map-side partial aggregation absorbing hot publishers.  The key is hashed
    after aggregation, once per fact row.

    For a table stored by date, ``parts_per_date`` gathers the events by date
    first, each date in that many parts.  The same shuffle then serves the
    groups and the files.
    """
    rows, dims = fact_grain(events, dim_pubs), FACT_DIMENSIONS
    if parts_per_date:
        part = F.pmod(F.xxhash64(*FACT_DIMENSIONS), F.lit(parts_per_date))
        rows, dims = rows.withColumn("_part", part).repartition("date", "_part"), [*FACT_DIMENSIONS, "_part"]
    grouped = rows.groupBy(*dims).agg(*event_measures())
    return grouped.withColumn("unique_key", surrogate_key(FACT_KEY_PARTS)).select(*FACT_COLUMNS)


ROLLUP_DIMENSIONS = [
    "event_date",
    "event_month",
    "publisher_id",
    "site_domain",
    "ad_unit_id",
    "campaign_id",
    "advertiser_id",
    "device_type",
    "country_code",
    "browser",
]


def daily_rollup(events: DataFrame) -> DataFrame:
    """The seven measures per date, publisher id and the other event dimensions."""
    return events.groupBy(*ROLLUP_DIMENSIONS).agg(*event_measures())


def regroup_measures(df: DataFrame, dims: list[str]) -> DataFrame:
    """Sum already-aggregated measures again at a coarser grain (all seven add up)."""
    return df.groupBy(*dims).agg(
        *[F.sum(m).cast("long").alias(m) for m in FACT_MEASURES[:5]],
        *[F.sum(m).cast("decimal(38,6)").alias(m) for m in FACT_MEASURES[5:]],
    )


def fact_daily_two_level(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """The daily fact computed as roll-up by publisher id, name lookup, then regroup.

    Equal to :func:`fact_daily`, which joins first and aggregates once (one
    shuffle instead of two); kept for checking that equality.
    """
    rolled = daily_rollup(events)
    named = with_publisher_names(rolled, dim_pubs).withColumns(fill_unknown()).withColumns(
        {"date": F.col("event_date"), "month": F.col("event_month")}
    )
    grouped = regroup_measures(named, FACT_DIMENSIONS)
    return grouped.withColumn("unique_key", surrogate_key(FACT_KEY_PARTS)).select(*FACT_COLUMNS)


def fct_publisher_performance(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Seven measures by date and publisher id, with the publisher's name and category."""
    daily = events.groupBy(F.col("event_date").alias("date"), "publisher_id").agg(*event_measures())
    names = dim_pubs.select("publisher_id", "publisher_name", "publisher_category")
    return lookup_join(daily, names, "publisher_id", "left").select(
        "date",
        "publisher_id",
        "publisher_name",
        "publisher_category",
        "ad_requests",
        "total_filled_impressions",
        "impressions",
        "viewable_impressions",
        "clicks",
        "total_revenue_usd",
        "total_bid_floor_usd",
    )
