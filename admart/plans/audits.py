"""Traffic and integrity audits.  Each returns the findings and never changes a table.

Raw audits read every delivered copy; the others read staged events and the
staged dimensions.  Dimension lookups are size-checked broadcast joins, so an
audit is one pass over the events plus, at most, one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.config import ts_ntz
from admart.functions.metrics import exact_sum, ratio
from admart.functions.timefns import hour_bucket, hours_between
from admart.operators.joins import attach_row, lookup_join
from admart.operators.stats import with_median_with_zeros

SEGMENT = ["publisher_id", "country_code", "device_type", "browser"]
CASE_AUDITED_COLUMNS = ["event_type", "site_domain", "device_type", "country_code", "browser"]


def audit_redeliveries(raw_events: DataFrame) -> DataFrame:
    """Event ids loaded more than once, and the revenue that summing every copy overstates."""
    rest = [c for c in raw_events.columns if c not in ("event_id", "_loaded_at")]
    newest = F.struct(F.col("_loaded_at"), *[F.col(c) for c in rest])
    per = raw_events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_loaded_at").alias("load_times"),
        exact_sum("revenue_usd").alias("total_revenue_usd"),
        F.max_by("revenue_usd", newest).alias("newest_revenue_usd"),
    )
    return per.filter(F.col("copies") > 1).withColumn(
        "overstated_usd", (F.col("total_revenue_usd") - F.col("newest_revenue_usd")).cast("decimal(38,6)")
    )


def audit_case_variants(raw_events: DataFrame, columns: Sequence[str] = CASE_AUDITED_COLUMNS) -> DataFrame:
    """Values that differ only in letter case, per audited column.

    Distinct spellings are counted first (map-side combined), so the second
    grouping sees one row per spelling, not per copy.
    """
    long = raw_events.select(*columns).unpivot([], list(columns), "column_name", "value")
    spellings = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    folded = spellings.groupBy("column_name", F.lower("value").alias("folded_value")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").cast("long").alias("rows"),
    )
    return folded.filter(F.size("variants") >= 2)


def audit_future_events(raw_events: DataFrame, as_of: str) -> DataFrame:
    """Raw copies dated strictly after ``as_of``, with how many hours ahead."""
    asof = ts_ntz(as_of)
    return raw_events.filter(F.col("event_timestamp") > asof).select(
        "event_id",
        "event_timestamp",
        "_loaded_at",
        "publisher_id",
        hours_between(asof, F.col("event_timestamp")).alias("hours_ahead"),
    )


def audit_negative_revenue(events: DataFrame) -> DataFrame:
    """Publishers with negative-revenue events: gross, negative and net revenue."""
    rev = F.col("revenue_usd")
    zero = F.lit(0).cast("decimal(38,6)")
    per = events.groupBy("publisher_id").agg(
        F.count_if(rev < 0).alias("negative_events"),
        F.coalesce(F.sum(F.when(rev > 0, rev)).cast("decimal(38,6)"), zero).alias("gross_revenue_usd"),
        F.coalesce(F.sum(F.when(rev < 0, rev)).cast("decimal(38,6)"), zero).alias("negative_revenue_usd"),
        F.coalesce(exact_sum("revenue_usd"), zero).alias("net_revenue_usd"),
    )
    return per.filter(F.col("negative_events") > 0)


def audit_orphan_campaigns(events: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Events whose non-NULL campaign id is unknown to the campaign table."""
    known = stg_campaigns.select("campaign_id")
    return lookup_join(events.filter(F.col("campaign_id").isNotNull()), known, "campaign_id", "left_anti").select(
        "event_id", "event_date", "publisher_id", "campaign_id", "advertiser_id", "revenue_usd"
    )


def _segment_bursts(
    counts: DataFrame, bucket: str, slots: Column, factor: float, min_events: int
) -> DataFrame:
    med = with_median_with_zeros(counts, SEGMENT, "events", slots, "median_events")
    return med.filter(
        (F.col("events") >= min_events) & (F.col("events") > F.lit(factor) * F.col("median_events"))
    ).select(*SEGMENT, bucket, "events", "median_events")


def audit_traffic_bursts(events: DataFrame, factor: float = 5.0, min_events: int = 20) -> DataFrame:
    """Segments whose events on one day exceed ``factor`` times their median day.

    Days run from the earliest to the latest event date of the whole input;
    days without events count as 0 in the median.
    """
    counts = events.groupBy(*SEGMENT, F.col("event_date").alias("bucket_date")).agg(
        F.count(F.lit(1)).alias("events")
    )
    span = events.agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    with_span = attach_row(counts, span)
    slots = F.datediff(F.col("_hi"), F.col("_lo")) + 1
    return _segment_bursts(with_span, "bucket_date", slots, factor, min_events)


def audit_hourly_bursts(events: DataFrame, factor: float = 5.0, min_events: int = 20) -> DataFrame:
    """Segments whose events in one hour exceed ``factor`` times their median hour."""
    hourly = events.withColumn("bucket_start", hour_bucket(F.col("event_timestamp")))
    counts = hourly.groupBy(*SEGMENT, "bucket_start").agg(F.count(F.lit(1)).alias("events"))
    span = counts.agg(F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi"))
    with_span = attach_row(counts, span)
    slots = F.timestamp_diff("HOUR", F.col("_lo"), F.col("_hi")) + 1
    return _segment_bursts(with_span, "bucket_start", slots, factor, min_events)


def audit_ad_unit_owner(events: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Events served on an ad unit owned by another publisher."""
    owners = stg_units.select("ad_unit_id", F.col("publisher_id").alias("owner_publisher_id"))
    return (
        lookup_join(events, owners, "ad_unit_id", "inner")
        .filter(F.col("publisher_id") != F.col("owner_publisher_id"))
        .select("event_id", "event_date", "publisher_id", "ad_unit_id", "owner_publisher_id")
    )


def audit_domain_mismatch(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Events whose site, lower-cased, is not the publisher's primary domain."""
    domains = dim_pubs.select("publisher_id", "primary_domain")
    return (
        lookup_join(events, domains, "publisher_id", "inner")
        .filter(
            F.col("site_domain").isNotNull()
            & F.col("primary_domain").isNotNull()
            & (F.lower("site_domain") != F.col("primary_domain"))
        )
        .select("event_id", "event_date", "publisher_id", "site_domain", "primary_domain")
    )


def audit_advertiser_mismatch(events: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Events whose advertiser does not own the event's campaign."""
    owners = stg_campaigns.select("campaign_id", F.col("advertiser_id").alias("campaign_advertiser_id"))
    return (
        lookup_join(events, owners, "campaign_id", "inner")
        .filter(F.col("advertiser_id").isNotNull() & (F.col("advertiser_id") != F.col("campaign_advertiser_id")))
        .select("event_id", "event_date", "campaign_id", "advertiser_id", "campaign_advertiser_id")
    )


def audit_out_of_flight(events: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Events dated outside their campaign's flight (both ends count as inside)."""
    flights = stg_campaigns.select("campaign_id", "campaign_start_date", "campaign_end_date")
    d, s, e = F.col("event_date"), F.col("campaign_start_date"), F.col("campaign_end_date")
    nearest = F.least(F.abs(F.datediff(d, s)), F.abs(F.datediff(d, e)))
    return (
        lookup_join(events, flights, "campaign_id", "inner")
        .filter((d < s) | (d > e))
        .select(
            "event_id", "event_date", "campaign_id", "campaign_start_date", "campaign_end_date",
            nearest.cast("int").alias("days_outside"),
        )
    )


def off_list(value: str, items: str) -> Column:
    """Whether a value is missing from a targeting list; NULL values and empty lists never miss."""
    v, lst = F.col(value), F.col(items)
    listed = F.exists(lst, lambda x: F.lower(x) == F.lower(v))
    return F.coalesce(v.isNotNull() & lst.isNotNull() & (F.size(lst) > 0) & ~listed, F.lit(False))


def audit_off_target(events: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    """Events served to a device or country outside the campaign's targeting lists."""
    lists = dim_campaigns.select(
        "campaign_id",
        F.col("targeting_device_types").alias("_devices"),
        F.col("targeting_countries").alias("_countries"),
    )
    flagged = lookup_join(events, lists, "campaign_id", "inner").select(
        "event_id",
        "event_date",
        "campaign_id",
        "device_type",
        "country_code",
        off_list("device_type", "_devices").alias("off_device"),
        off_list("country_code", "_countries").alias("off_country"),
    )
    return flagged.filter(F.col("off_device") | F.col("off_country"))


def campaign_delivery_by_target(events: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    """Delivered events per known campaign, split by whether they hit the targeting.

    Uses the same rules as the off-target audit (case-insensitive, empty or
    NULL lists and NULL event values never count as misses), aggregated per
    campaign: one pass with a size-checked lookup and map-side combining.
    """
    lists = dim_campaigns.select(
        "campaign_id",
        F.col("targeting_device_types").alias("_devices"),
        F.col("targeting_countries").alias("_countries"),
    )
    flagged = lookup_join(events, lists, "campaign_id", "inner").select(
        "campaign_id",
        off_list("device_type", "_devices").alias("_off_d"),
        off_list("country_code", "_countries").alias("_off_c"),
    )
    per = flagged.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("_off_d") & ~F.col("_off_c")).alias("on_target_events"),
        F.count_if(F.col("_off_d")).alias("off_device_events"),
        F.count_if(F.col("_off_c")).alias("off_country_events"),
    )
    return per.withColumn("off_target_share", ratio(F.col("events") - F.col("on_target_events"), F.col("events")))


def audit_inactive_units(events: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Traffic on ad units whose newest version is inactive."""
    inactive = stg_units.filter(F.col("is_active") == 0).select("ad_unit_id")
    return lookup_join(events, inactive, "ad_unit_id", "left_semi").select(
        "event_id", "event_date", "publisher_id", "ad_unit_id"
    )


def audit_fact_key_collisions(fact: DataFrame) -> DataFrame:
    """Fact keys held by more than one fact row."""
    per = fact.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.array_sort(F.collect_set("publisher_name")).alias("publisher_names"),
        F.sum("ad_requests").cast("long").alias("ad_requests"),
    )
    return per.filter(F.col("fact_rows") > 1)


def late_arrival_profile(raw_events: DataFrame, lookback_days: int = 10) -> DataFrame:
    """How late copies load per event date, and how many miss the lookback window."""
    delay = F.datediff(F.to_date("_loaded_at"), F.to_date("event_timestamp"))
    per = (
        raw_events.withColumn("_delay", delay)
        .groupBy(F.to_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("_delay") <= 0).alias("same_day"),
            F.count_if(F.col("_delay").between(1, lookback_days)).alias("within_lookback"),
            F.count_if(F.col("_delay") > lookback_days).alias("after_lookback"),
            F.max(hours_between(F.col("event_timestamp"), F.col("_loaded_at"))).alias("max_delay_hours"),
        )
    )
    return per.withColumn("share_after_lookback", ratio(F.col("after_lookback"), F.col("copies")))
