"""Reports on the viewers behind events: shared audiences and the impressions that lead to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.config import ts_ntz
from admart.functions.metrics import ratio
from admart.operators.dedup import latest_by_key
from admart.operators.joins import lookup_join


def newest_matches(viewers: DataFrame) -> DataFrame:
    """``(event_id, viewer_id)``: each event's newest viewer match; NULL where that one says that the viewer opted out."""
    return latest_by_key(viewers.select("event_id", "viewer_id", "matched_at"), ["event_id"], ["matched_at"]).select("event_id", "viewer_id")


def campaign_audience_overlap(events: DataFrame, viewers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pairs of one advertiser's campaigns that reached the same viewers, with how many of them they share.

    Viewers who saw the same set of campaigns are counted together before any
    pairs are formed, so a pair is made once per set, not once per viewer.
    """
    owners = campaigns.select("campaign_id", "advertiser_id")
    shown = events.filter((F.col("event_type") == "impression") & F.col("campaign_id").isNotNull()).select("event_id", "campaign_id")
    seen = shown.join(newest_matches(viewers).filter(F.col("viewer_id").isNotNull()), "event_id").select("campaign_id", "viewer_id").distinct()
    sets = lookup_join(seen, owners, "campaign_id", "inner").groupBy("advertiser_id", "viewer_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("seen"))
    alike = sets.groupBy("advertiser_id", "seen").agg(F.count(F.lit(1)).alias("n"))
    reach = alike.select("n", F.explode("seen").alias("campaign_id")).groupBy("campaign_id").agg(F.sum("n").alias("reach"))
    first = alike.select("advertiser_id", "n", "seen", F.posexplode("seen").alias("at", "campaign_a"))
    pairs = first.select("advertiser_id", "n", "campaign_a", F.explode(F.slice("seen", F.col("at") + 2, F.size("seen"))).alias("campaign_b"))
    shared = pairs.groupBy("advertiser_id", "campaign_a", "campaign_b").agg(F.sum("n").alias("shared_viewers"))
    for side in ("a", "b"):
        shared = shared.join(reach.toDF(f"campaign_{side}", f"reach_{side}"), f"campaign_{side}")
    return shared.select(
        "advertiser_id", "campaign_a", "campaign_b", "reach_a", "reach_b", "shared_viewers",
        ratio(F.col("shared_viewers"), F.least("reach_a", "reach_b")).alias("overlap_share"),
    )


def click_attribution(events: DataFrame, viewers: DataFrame, start_date: str, half_life_days: int = 7) -> DataFrame:
    """Clicks credited to the viewer's earlier impressions of the same campaign, per publisher of those impressions.

    A click splits one credit among its touches, each of which weighs half as
    much for every ``half_life_days`` of age.  The weights of a click's touches
    have the same proportions at every click, so running sums over time give
    each touch its credit: one forward for the weight before a click, one back
    for the clicks after a touch.  No click is ever paired with its touches.
    Clicks without any are counted per campaign under a NULL publisher.
    """
    micros = F.timestamp_diff("MICROSECOND", ts_ntz(start_date), F.col("event_timestamp"))
    kinds = events.filter(F.col("event_type").isin("impression", "click") & F.col("campaign_id").isNotNull())
    seen = kinds.join(newest_matches(viewers), "event_id", "left").select(
        "campaign_id", "viewer_id", "publisher_id", (F.col("event_type") == "click").alias("click"), micros.alias("at")
    )
    path, click = ["viewer_id", "campaign_id"], F.col("click")
    before = Window.partitionBy(*path).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*path).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    weight = F.pow(F.lit(2.0), F.col("at") / (half_life_days * 86_400_000_000))
    matched = seen.filter(F.col("viewer_id").isNotNull()).withColumn("_w", weight)
    reached = matched.withColumn("_before", F.when(click, F.sum(F.when(~click, F.col("_w"))).over(before)))
    credited = reached.withColumns({"_share": F.sum(1 / F.col("_before")).over(after), "_clicks": F.count("_before").over(after)})
    # A publisher's earliest touch comes before the most clicks.
    touches = credited.filter(~click).groupBy(*path, "publisher_id").agg(
        F.sum(F.col("_w") * F.coalesce("_share", F.lit(0.0))).alias("credit"), F.max("_clicks").alias("clicks")
    )
    assisted = touches.filter("clicks > 0").groupBy("campaign_id", "publisher_id").agg(F.sum("credit").alias("credited_clicks"), F.sum("clicks").alias("assisted_clicks"))
    alone = reached.filter(click & F.col("_before").isNull()).select("campaign_id").unionByName(seen.filter(click & F.col("viewer_id").isNull()).select("campaign_id"))
    rest = alone.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("assisted_clicks"))
    return assisted.unionByName(
        rest.select("campaign_id", F.lit(None).cast("long").alias("publisher_id"), F.col("assisted_clicks").cast("double").alias("credited_clicks"), "assisted_clicks")
    )
