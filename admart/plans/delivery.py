"""Delivery reports: fill-rate drops by hour, the life of ad units, and campaign reach."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions.metrics import ratio
from admart.functions.timefns import hour_bucket
from admart.operators.dedup import latest_by_key
from admart.operators.joins import lookup_join
from admart.plans.attribution import newest_matches
from admart.plans.audits import off_list


def hourly_fill_rate_drops(events: DataFrame, factor: str = "0.75", min_requests: int = 10, days: int = 7) -> DataFrame:
    """Fill rate per publisher and hour against the same hour of day on the ``days`` dates before.

    ``is_drop`` marks an hour whose fill rate is below ``factor`` times the
    baseline, if both rest on ``min_requests`` events.  It compares products of
    whole numbers, so a rate exactly at the limit is never a drop.  Events are
    counted by hour first; the window then sees one row per publisher and hour.
    """
    hourly = events.groupBy("publisher_id", hour_bucket(F.col("event_timestamp")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("ad_requests"), F.sum("is_filled").cast("long").alias("filled_impressions")
    )
    day = F.datediff(F.to_date("bucket_start"), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("publisher_id", F.hour("bucket_start")).orderBy(day).rangeBetween(-days, -1)
    based = hourly.withColumns(
        {
            "baseline_requests": F.coalesce(F.sum("ad_requests").over(before), F.lit(0)),
            "_filled": F.coalesce(F.sum("filled_impressions").over(before), F.lit(0)),
        }
    )
    limit = Fraction(factor)
    exact = {c: F.col(c).cast("decimal(14,0)") for c in ("ad_requests", "filled_impressions", "baseline_requests", "_filled")}
    below = exact["filled_impressions"] * exact["baseline_requests"] * F.lit(limit.denominator) < (
        exact["_filled"] * exact["ad_requests"] * F.lit(limit.numerator)
    )
    rate, baseline = ratio(F.col("filled_impressions"), F.col("ad_requests")), ratio(F.col("_filled"), F.col("baseline_requests"))
    return based.select(
        "publisher_id",
        "bucket_start",
        "ad_requests",
        "filled_impressions",
        rate.alias("fill_rate"),
        "baseline_requests",
        baseline.alias("baseline_fill_rate"),
        (rate - baseline).alias("fill_rate_change"),
        ((F.least("ad_requests", "baseline_requests") >= min_requests) & below).alias("is_drop"),
    )


def ad_unit_lifecycle(events: DataFrame, raw_units: DataFrame) -> DataFrame:
    """Per ad unit, when it was created and switched off, and its traffic outside its active life.

    A stored version holds from its creation time until the unit's next one.
    Each event is matched with the version in force and counted per unit with
    map-side combining, so a busy unit never gathers in one task.
    """
    versions = latest_by_key(raw_units, ["ad_unit_id", "created_at"], []).select(
        "ad_unit_id",
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(Window.partitionBy("ad_unit_id").orderBy("created_at")).alias("valid_to"),
        F.coalesce(F.col("is_active") == 0, F.lit(False)).alias("inactive"),
    )
    last_active = F.max(F.when(~F.col("inactive"), F.col("valid_from"))).over(Window.partitionBy("ad_unit_id"))
    in_last_run = F.col("_last_active").isNull() | (F.col("valid_from") > F.col("_last_active"))
    units = versions.withColumn("_last_active", last_active).groupBy("ad_unit_id").agg(
        F.min("valid_from").alias("first_created_at"), F.min(F.when(in_last_run, F.col("valid_from"))).alias("inactive_since")
    )
    held = versions.withColumnRenamed("ad_unit_id", "_unit")
    at = F.col("event_timestamp")
    in_force = (F.col("ad_unit_id") == F.col("_unit")) & (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    traffic = lookup_join(events.select("ad_unit_id", "event_timestamp", "event_date"), held, in_force, "left").groupBy("ad_unit_id").agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_unit").isNull()).alias("events_before_creation"),
        F.count_if("inactive").alias("events_while_inactive"),
    )
    return units.join(traffic, "ad_unit_id", "left").fillna(0, ["events", "events_before_creation", "events_while_inactive"])


def campaign_reach_frequency(events: DataFrame, viewers: DataFrame) -> DataFrame:
    """How many viewers each campaign reached, and how often, from impressions and their newest viewer match.

    A newest match without a viewer (an opt-out) leaves the event without one.
    Exposures are counted by campaign and viewer before they are counted by
    campaign, so neither a large campaign nor its unmatched events gather in one task.
    """
    exposures = events.filter((F.col("event_type") == "impression") & F.col("campaign_id").isNotNull()).select("event_id", "campaign_id")
    seen = exposures.join(newest_matches(viewers), "event_id", "left")
    per_viewer = seen.groupBy("campaign_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    matched = F.when(F.col("viewer_id").isNotNull(), F.col("n"))
    return (
        per_viewer.groupBy("campaign_id")
        .agg(
            F.sum("n").alias("impressions"),
            F.coalesce(F.sum(matched), F.lit(0)).alias("matched_impressions"),
            F.count("viewer_id").alias("reach"),
            F.coalesce(F.max(matched), F.lit(0)).alias("max_frequency"),
        )
        .select(
            "campaign_id", "impressions", "matched_impressions", "reach",
            ratio(F.col("matched_impressions"), F.col("reach")).alias("avg_frequency"), "max_frequency",
        )
    )


def campaign_available_supply(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many events fit each campaign's flight and targeting, how many of them stayed unfilled or were its own.

    ``campaigns`` is the campaign dimension.  Events are counted by date, device
    and country, also with either one or both left open.  A campaign then looks
    up the values of its lists; an empty list looks up the open one.
    """
    value = lambda c: F.coalesce(F.concat(F.lit("="), F.lower(c)), F.lit(""))
    counts = events.groupBy("event_date", value("device_type").alias("d"), value("country_code").alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_filled") == 0).alias("unfilled")
    )
    open_too = lambda c: F.explode(F.array(F.col(c), F.lit("*"))).alias(c)
    supply = counts.select("event_date", "n", "unfilled", open_too("d"), "c").select("event_date", "n", "unfilled", "d", open_too("c"))
    supply = supply.groupBy("event_date", "d", "c").agg(F.sum("n").alias("n"), F.sum("unfilled").alias("unfilled"))

    def wanted(items: str):
        listed = F.array_distinct(F.transform(items, lambda x: F.concat(F.lit("="), F.lower(x))))
        return F.explode(F.when(F.size(items) > 0, F.concat(listed, F.array(F.lit("")))).otherwise(F.array(F.lit("*"))))

    flight = ["campaign_id", "campaign_start_date", "campaign_end_date"]
    keys = campaigns.select(*flight, "targeting_countries", wanted("targeting_device_types").alias("d")).select(*flight, "d", wanted("targeting_countries").alias("c"))
    in_flight = F.col("event_date").between(F.col("campaign_start_date"), F.col("campaign_end_date"))
    fitting = lookup_join(supply, keys, ["d", "c"], "inner").filter(in_flight).groupBy("campaign_id").agg(
        F.sum("n").alias("fitting_requests"), F.sum("unfilled").alias("unfilled_requests")
    )
    lists = campaigns.select(*flight, "targeting_device_types", "targeting_countries")
    named = lookup_join(events.filter(F.col("campaign_id").isNotNull()), lists, "campaign_id", "inner")
    on_target = ~off_list("device_type", "targeting_device_types") & ~off_list("country_code", "targeting_countries")
    own = named.filter(in_flight & on_target).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("own_events"))
    numbers = ["fitting_requests", "unfilled_requests", "own_events"]
    found = campaigns.select("campaign_id").join(fitting, "campaign_id", "left").join(own, "campaign_id", "left").fillna(0, numbers)
    return found.select("campaign_id", *numbers, ratio(F.col("own_events"), F.col("fitting_requests")).alias("own_share"))
