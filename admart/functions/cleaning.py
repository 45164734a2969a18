"""Cleaning rules as column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.sources.schemas import MONEY

# Dimension columns whose NULLs the fact reports as this value.
UNKNOWN = "unknown"
FACT_FILLED_DIMENSIONS = ["site_domain", "ad_unit_id", "device_type", "country_code", "browser"]


def clean_event_columns() -> list[Column]:
    """Staged event columns from one raw copy, in staged order."""
    ts = F.col("event_timestamp")
    event_date = F.to_date(ts)
    return [
        ts.alias("event_timestamp"),
        event_date.alias("event_date"),
        F.trunc(event_date, "month").alias("event_month"),
        F.col("event_id"),
        F.lower("event_type").alias("event_type"),
        F.col("publisher_id"),
        F.col("site_domain"),
        F.col("ad_unit_id"),
        F.nullif(F.col("campaign_id"), F.lit(0)).alias("campaign_id"),
        F.nullif(F.col("advertiser_id"), F.lit(0)).alias("advertiser_id"),
        F.col("device_type"),
        F.lower("country_code").alias("country_code"),
        F.col("browser"),
        F.coalesce(F.col("is_filled").cast("long"), F.lit(0).cast("long")).alias("is_filled"),
        F.col("revenue_usd").cast(MONEY).alias("revenue_usd"),
        F.col("bid_floor_usd").cast(MONEY).alias("bid_floor_usd"),
    ]


def clean_publisher_columns() -> list[Column]:
    """Staged publisher columns: category recode, domain and country case fixes."""
    category = F.col("publisher_category")
    return [
        F.col("publisher_id"),
        F.col("publisher_name"),
        F.when(category == F.lit("mobile_gaming"), F.lit("mobile gaming"))
        .otherwise(category)
        .alias("publisher_category"),
        F.lower("primary_domain").alias("primary_domain"),
        F.col("account_manager"),
        F.upper("country").alias("country_code"),
        F.col("created_at"),
        F.col("updated_at"),
    ]


def fill_unknown(cols: Sequence[str] = FACT_FILLED_DIMENSIONS) -> dict[str, Column]:
    """NULL becomes ``unknown`` in the given string columns."""
    return {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in cols}


def surrogate_key(parts: Sequence[tuple[str, str]], separator: str = "") -> Column:
    """Lower-case hex MD5 over ``(column, NULL default)`` parts, in order.

    Every part is coalesced before concatenation, so one NULL never nulls the
    key.  Without a separator, different part boundaries can collide; pass a
    separator to avoid that.
    """
    pieces = [F.coalesce(F.col(c).cast("string"), F.lit(d)) for c, d in parts]
    joined = F.concat_ws(separator, *pieces) if separator else F.concat(*pieces)
    return F.md5(joined)


# The fact key parts in hashing order, with the default used for NULL.
FACT_KEY_PARTS = [
    ("date", "1970-01-01"),
    ("publisher_name", UNKNOWN),
    ("ad_unit_id", UNKNOWN),
    ("site_domain", UNKNOWN),
    ("device_type", UNKNOWN),
    ("browser", UNKNOWN),
    ("campaign_id", "0"),
    ("advertiser_id", "0"),
    ("country_code", UNKNOWN),
]


def split_list(col: str) -> Column:
    """Comma-separated text to a list: items trimmed, empty items dropped.

    NULL stays NULL and an empty string gives an empty list.
    """
    items = F.transform(F.split(F.col(col), ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.filter(items, lambda x: x != F.lit("")))
