"""Approximate summaries that stay cheap at any scale (sketches, not exact sets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.joins import lookup_join


def approx_distinct_events_by_publisher_day(raw_events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct event ids per publisher and event date, estimated with an HLL sketch.

    The sketch (Apache DataSketches HLL) keeps an exact coupon list while a
    group is small and a fixed array of ``2 ** lg_config_k`` registers once it
    is large (relative error about 0.4% at k=16), so neither repeats nor a
    hot publisher make the per-group state grow, and partial sketches merge
    map-side before the shuffle.
    """
    sketch = F.hll_sketch_agg("event_id", lg_config_k)
    return raw_events.groupBy("publisher_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("long").alias("approx_events")
    )


def approx_revenue_quantiles_by_format(events: DataFrame, stg_units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of revenue per filled event for each ad format (rank error 1/accuracy)."""
    filled = events.filter(F.col("is_filled") == 1)
    units = stg_units.select("ad_unit_id", "ad_format")
    joined = lookup_join(filled, units, "ad_unit_id", "left")
    q = F.percentile_approx(F.col("revenue_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("ad_format").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(
        "ad_format", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_sites(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest sites (lower-cased) by staged event count.

    Counts are map-side combined per site and the cut is a distributed top-k,
    so the estimate is exact here (zero error, within any stated bound).
    """
    counts = (
        events.filter(F.col("site_domain").isNotNull())
        .groupBy(F.lower("site_domain").alias("site_domain"))
        .agg(F.count(F.lit(1)).alias("estimated_events"))
    )
    order = [F.col("estimated_events").desc(), F.col("site_domain").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("site_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
