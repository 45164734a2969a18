"""Named metrics over the daily fact.

A metric is an aggregate ``Column`` evaluated at whatever grain the caller
groups by.  Ratios divide sums and are never averages of ratios, so they stay
right at every grain; money is summed exactly as decimals and rounded only as
the last step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_sum(col: str, precision: int = 38, scale: int = 6) -> Column:
    """Exact decimal sum, widened to ``decimal(38, scale)``."""
    return F.sum(col).cast(f"decimal({precision},{scale})")


def _count_sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


# name -> aggregate over fact rows, in the order reports list them.
METRICS: dict[str, Callable[[], Column]] = {
    "revenue_usd": lambda: F.round(
        F.coalesce(F.sum("total_revenue_usd"), F.lit(0)).cast("decimal(38,6)"), 2
    ).cast("decimal(38,2)"),
    "ad_requests": lambda: _count_sum("ad_requests"),
    "filled_impressions": lambda: _count_sum("total_filled_impressions"),
    "impressions": lambda: _count_sum("impressions"),
    "viewable_impressions": lambda: _count_sum("viewable_impressions"),
    "clicks": lambda: _count_sum("clicks"),
    "fill_rate": lambda: ratio(F.sum("total_filled_impressions"), F.sum("ad_requests")),
    "ctr": lambda: ratio(F.sum("clicks"), F.sum("impressions")),
    "viewability_rate": lambda: ratio(F.sum("viewable_impressions"), F.sum("impressions")),
}


# The metric file's labels, as aliases of the metrics above.
METRIC_ALIASES = {
    "sum_revenue": "revenue_usd",
    "sum_impressions": "impressions",
    "sum_viewable_impressions": "viewable_impressions",
    "sum_ad_requests": "ad_requests",
    "sum_filled_impressions": "filled_impressions",
    "sum_clicks": "clicks",
}


def metric(name: str) -> Column:
    """The named metric's aggregate column, aliased to its name."""
    return METRICS[METRIC_ALIASES.get(name, name)]().alias(name)


# The seven additive measures of one group of staged events, as the fact defines them.
def event_measures() -> list[Column]:
    """The seven additive measures of a group of staged events, as the fact defines them."""
    et = F.col("event_type")
    return [
        F.count(F.lit(1)).alias("ad_requests"),
        F.coalesce(F.sum("is_filled"), F.lit(0)).cast("long").alias("total_filled_impressions"),
        F.count_if(et == F.lit("impression")).alias("impressions"),
        F.count_if(et == F.lit("viewable_impression")).alias("viewable_impressions"),
        F.count_if(et == F.lit("click")).alias("clicks"),
        exact_sum("revenue_usd").alias("total_revenue_usd"),
        exact_sum("bid_floor_usd").alias("total_bid_floor_usd"),
    ]
