"""Setting suspect traffic aside, so that reported revenue rests on the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.metrics import ratio
from admart.operators.joins import attach_row, lookup_join
from admart.plans import marts
from admart.plans.audits import SEGMENT, audit_traffic_bursts
from admart.plans.models import Models
from admart.session import stored
from admart.sources.warehouse import Warehouse


def with_reasons(events: DataFrame, campaigns: DataFrame, units: DataFrame, bursts: DataFrame) -> DataFrame:
    """Staged events with ``reasons``, an array of why each is suspect; empty for trusted ones.

    The rules are those of the audits, put to each event in one pass of lookups.
    ``bursts`` holds the segments and dates of the traffic burst audit.
    """
    known = campaigns.select(
        "campaign_id", F.col("advertiser_id").alias("_advertiser"), "campaign_start_date", "campaign_end_date", F.lit(True).alias("_known")
    )
    owners = units.select("ad_unit_id", F.col("publisher_id").alias("_owner"))
    burst = bursts.select(*[F.col(c).alias(f"_{c}") for c in SEGMENT], "bucket_date", F.lit(True).alias("_burst"))
    same_segment = F.col("event_date") == F.col("bucket_date")
    for c in SEGMENT:
        same_segment = same_segment & F.col(c).eqNullSafe(F.col(f"_{c}"))
    looked_up = lookup_join(lookup_join(lookup_join(events, known, "campaign_id"), owners, "ad_unit_id"), burst, same_segment)
    rules = {
        "negative_revenue": F.col("revenue_usd") < 0,
        "orphan_campaign": F.col("campaign_id").isNotNull() & F.col("_known").isNull(),
        "traffic_burst": F.col("_burst"),
        "wrong_ad_unit": F.col("publisher_id") != F.col("_owner"),
        "wrong_advertiser": F.col("advertiser_id") != F.col("_advertiser"),
        "out_of_flight": (F.col("event_date") < F.col("campaign_start_date")) | (F.col("event_date") > F.col("campaign_end_date")),
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return looked_up.select(*events.columns, reasons.alias("reasons"))


def isolate_suspect_traffic(warehouse: Warehouse, models: Models) -> DataFrame:
    """Store suspect events by reason and the daily fact of all others; returns the suspect events.

    Fails if trusted and suspect events do not add up to the staged ones.
    """
    staged = warehouse.replace_table(models.stg_events, "stg_ad_events", "event_date")
    bursts = warehouse.replace_table(audit_traffic_bursts(staged), "traffic_bursts")
    judged = with_reasons(staged, models.stg_campaigns, models.stg_ad_units, bursts)
    apart = judged.select("event_id", F.explode("reasons").alias("reason"), "event_date", "publisher_id", "revenue_usd")
    suspects = warehouse.replace_table(apart, "suspect_events")
    trusted = warehouse.replace_table(
        marts.fact_daily(judged.filter(F.size("reasons") == 0), models.dim_publishers, warehouse.parts_per_date("stg_ad_events")),
        "fct_trusted_events_daily",
        "date",
        gathered=True,
    )
    kept = trusted.agg(F.sum("ad_requests")).first()[0] or 0
    set_aside, total = suspects.select("event_id").distinct().count(), staged.count()
    if kept + set_aside != total:
        raise RuntimeError(f"{kept} trusted and {set_aside} suspect events do not add up to {total} staged ones")
    return suspects


ATTRIBUTES = ["device_type", "browser", "country_code", "site_domain"]


def suspect_combinations(models: Models, one_in: int = 10) -> DataFrame:
    """Combinations of attributes that hold at least one in ``one_in`` of the events with a reason.

    Events are first counted by their four attributes and reasons; only these
    counts are then added up for every choice of attributes left open.  At most
    ``one_in`` combinations of each choice can hold that share of a reason, so
    those that all events are looked up in are few.
    """
    staged = stored(models.stg_events, "staged")
    judged = with_reasons(staged, models.stg_campaigns, models.stg_ad_units, stored(audit_traffic_bursts(staged), "bursts"))
    cells = stored(judged.groupBy(*[F.lower(a).alias(a) for a in ATTRIBUTES], "reasons").agg(F.count(F.lit(1)).alias("n")), "cells")
    fixed = [[a for i, a in enumerate(ATTRIBUTES) if mask >> i & 1] for mask in range(1, 1 << len(ATTRIBUTES))]
    # An attribute that is fixed has a value, so NULL always means open.
    choices = F.filter(
        F.array(*[F.when(F.forall(F.array(*own), lambda v: v.isNotNull()), F.struct(*[(F.col(a) if a in own else F.lit(None).cast("string")).alias(a) for a in ATTRIBUTES])) for own in fixed]),
        lambda c: c.isNotNull(),
    )
    reasons = cells.select("n", *ATTRIBUTES, F.explode("reasons").alias("reason"))
    totals = reasons.groupBy("reason").agg(F.sum("n").alias("with_reason"))
    suspects = reasons.select("reason", "n", F.explode(choices).alias("fixed")).groupBy("reason", "fixed").agg(F.sum("n").alias("suspect_events"))
    found = stored(suspects.join(F.broadcast(totals), "reason").filter(one_in * F.col("suspect_events") >= F.col("with_reason")), "combinations")
    events = cells.select("n", F.explode(choices).alias("fixed")).join(F.broadcast(found.select("fixed").distinct()), "fixed").groupBy("fixed").agg(F.sum("n").alias("events"))
    share = ratio(F.col("suspect_events"), F.col("events"))
    return attach_row(found.join(events, "fixed"), cells.agg(F.sum("n").alias("_all"))).select(
        "reason", "fixed.*", "suspect_events", "events", share.alias("suspect_share"), (share / ratio(F.col("with_reason"), F.col("_all"))).alias("lift")
    )
