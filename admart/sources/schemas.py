"""Declared schemas of the four raw tables and of the staged events."""

from __future__ import annotations

from pyspark.sql import types as T

STR, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
NTZ, DATE = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 6)
BUDGET = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AD_EVENTS = _schema(
    ("event_id", STR),
    ("event_type", STR),
    ("event_timestamp", NTZ),
    ("publisher_id", LONG),
    ("site_domain", STR),
    ("ad_unit_id", STR),
    ("campaign_id", LONG),
    ("advertiser_id", LONG),
    ("device_type", STR),
    ("country_code", STR),
    ("browser", STR),
    ("revenue_usd", MONEY),
    ("bid_floor_usd", MONEY),
    ("is_filled", INT),
    ("_loaded_at", NTZ),
)

PUBLISHERS = _schema(
    ("publisher_id", LONG),
    ("publisher_name", STR),
    ("publisher_category", STR),
    ("primary_domain", STR),
    ("account_manager", STR),
    ("country", STR),
    ("created_at", NTZ),
    ("updated_at", NTZ),
)

CAMPAIGNS = _schema(
    ("campaign_id", LONG),
    ("campaign_name", STR),
    ("advertiser_id", LONG),
    ("advertiser_name", STR),
    ("campaign_start_date", DATE),
    ("campaign_end_date", DATE),
    ("campaign_budget_usd", BUDGET),
    ("campaign_status", STR),
    ("targeting_device_types", STR),
    ("targeting_countries", STR),
    ("created_at", NTZ),
)

AD_UNITS = _schema(
    ("ad_unit_id", STR),
    ("publisher_id", LONG),
    ("ad_unit_name", STR),
    ("ad_format", STR),
    ("ad_size", STR),
    ("placement_type", STR),
    ("is_active", INT),
    ("created_at", NTZ),
)

# Matches of events to pseudonymous viewers; read only by the reach report.
EVENT_VIEWERS = _schema(("event_id", STR), ("viewer_id", LONG), ("matched_at", NTZ))

RAW = {
    "ad_events": AD_EVENTS,
    "publishers": PUBLISHERS,
    "campaigns": CAMPAIGNS,
    "ad_units": AD_UNITS,
    "event_viewers": EVENT_VIEWERS,
}

STAGED_EVENTS = _schema(
    ("event_timestamp", NTZ),
    ("event_date", DATE),
    ("event_month", DATE),
    ("event_id", STR),
    ("event_type", STR),
    ("publisher_id", LONG),
    ("site_domain", STR),
    ("ad_unit_id", STR),
    ("campaign_id", LONG),
    ("advertiser_id", LONG),
    ("device_type", STR),
    ("country_code", STR),
    ("browser", STR),
    ("is_filled", LONG),
    ("revenue_usd", MONEY),
    ("bid_floor_usd", MONEY),
)

STAGED_EVENT_COLUMNS = STAGED_EVENTS.fieldNames()
RAW_EVENT_COLUMNS = AD_EVENTS.fieldNames()

# Fact grain in output order (the key columns other than unique_key).
FACT_DIMENSIONS = [
    "date",
    "month",
    "site_domain",
    "ad_unit_id",
    "campaign_id",
    "advertiser_id",
    "device_type",
    "country_code",
    "browser",
    "publisher_name",
    "publisher_category",
]
FACT_MEASURES = [
    "ad_requests",
    "total_filled_impressions",
    "impressions",
    "viewable_impressions",
    "clicks",
    "total_revenue_usd",
    "total_bid_floor_usd",
]
FACT_COLUMNS = ["unique_key", *FACT_DIMENSIONS, *FACT_MEASURES]
