"""What changed, and when: drivers of weekly revenue and lasting shifts of daily traffic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.config import date_lit
from admart.functions.metrics import exact_sum


def revenue_change_drivers(events: DataFrame, weeks: Sequence[str]) -> DataFrame:
    """Each publisher's revenue change from the week before, split into the effects of traffic, fill rate and price.

    ``weeks`` are the Mondays to report.  A week's sums count once for itself
    and once as the week before the next, so no join is needed.
    """
    money = lambda c: F.coalesce(c.cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
    sums = events.groupBy(F.to_date(F.date_trunc("week", "event_date")).alias("week"), "publisher_id").agg(
        F.count(F.lit(1)).alias("r"), F.sum("is_filled").alias("f"), exact_sum("revenue_usd").alias("v")
    )
    roles = F.explode(F.array(F.struct(F.col("week").alias("week_start"), F.lit(True).alias("now")), F.struct(F.date_add("week", 7).alias("week_start"), F.lit(False).alias("now"))))
    both = sums.select("publisher_id", "r", "f", "v", roles.alias("_t")).select("publisher_id", "r", "f", "v", "_t.*").filter(F.col("week_start").isin(*map(date_lit, weeks)))
    amounts = both.groupBy("week_start", "publisher_id").agg(
        *[F.coalesce(F.sum(F.when(now, F.col(c))), F.lit(0)).cast("double").alias(c + mark) for c in ("r", "f") for mark, now in (("1", F.col("now")), ("0", ~F.col("now")))],
        money(F.sum(F.when(F.col("now"), F.col("v")))).alias("revenue_usd"),
        money(F.sum(F.when(~F.col("now"), F.col("v")))).alias("previous_revenue_usd"),
    )
    r1, r0, f1, f0 = (F.col(c) for c in ("r1", "r0", "f1", "f0"))
    v1, v0 = F.col("revenue_usd").cast("double"), F.col("previous_revenue_usd").cast("double")
    change, filled = (F.col("revenue_usd") - F.col("previous_revenue_usd")).cast("double"), (f1 != 0) & (f0 != 0)
    effects = {
        "traffic_effect": F.when(filled, (r1 - r0) * F.try_divide(v0, r0)).otherwise(change),
        "fill_effect": F.when(filled, r1 * (F.try_divide(f1, r1) - F.try_divide(f0, r0)) * F.try_divide(v0, f0)).otherwise(0.0),
        "price_effect": F.when(filled, f1 * (F.try_divide(v1, f1) - F.try_divide(v0, f0))).otherwise(0.0),
    }
    return amounts.select("week_start", "publisher_id", "revenue_usd", "previous_revenue_usd", *[F.round(e, 9).alias(n) for n, e in effects.items()])


def traffic_level_shifts(events: DataFrame, first_day: str, last_day: str, least_days: int = 7) -> DataFrame:
    """The date that best divides each publisher's daily numbers of events into two levels.

    Of a series with sum S over N days, a split into n and m days with sums a
    and b lowers the squared deviations by (a*m - b*n)^2 / (N*n*m).  Whole
    multiples of these are compared, so the choice is exact.  Days without
    events add nothing to any sum and are never made up.
    """
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = (end - start).days + 1
    splits = range(least_days, days - least_days + 1)
    common = lcm(*[n * (days - n) for n in splits])
    exact = lambda c: c.cast("decimal(18,0)")
    daily = events.filter(F.col("event_date").between(date_lit(start), date_lit(end))).groupBy("publisher_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    sums = daily.groupBy("publisher_id").agg(
        F.sum("n").alias("total"),
        F.sum(exact(F.col("n")) * exact(F.col("n"))).alias("squares"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("event_date") < date_lit(start + dt.timedelta(n)), F.col("n"))), F.lit(0)) for n in splits]).alias("before"),
    )

    def split(i: int, n: int):
        m, a = days - n, F.col("before")[i]
        gap = exact(a * m - (F.col("total") - a) * n)
        gain = (gap * gap).cast("decimal(27,0)") * F.lit(common // (n * m)).cast("decimal(10,0)")
        return F.struct(gain.alias("gain"), F.lit(-n).alias("earlier"), a.alias("a"), (gap.cast("double") * gap.cast("double") / (n * m)).alias("lowered"))

    best = sums.withColumn("best", F.array_max(F.array(*[split(i, n) for i, n in enumerate(splits)])))
    spread = days * F.col("squares") - exact(F.col("total")) * exact(F.col("total"))
    n = -F.col("best.earlier")
    return best.filter(spread > 0).select(
        "publisher_id",
        F.date_add(date_lit(start), n).alias("shift_date"),
        (F.col("best.a") / n).alias("level_before"),
        ((F.col("total") - F.col("best.a")) / (days - n)).alias("level_after"),
        (F.col("best.lowered") / spread.cast("double")).alias("explained_share"),
    )
