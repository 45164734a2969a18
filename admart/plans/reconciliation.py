"""Accounting between raw event copies and the daily fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.config import RunConfig
from admart.functions.metrics import exact_sum, ratio
from admart.operators.dedup import latest_by_key
from admart.operators.filters import drop_future, history_filter


def _usd(amount: Column) -> Column:
    """An exact amount; 0 where there is none."""
    return F.coalesce(amount.cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))


def reconcile_raw_to_fact(raw_events: DataFrame, fact: DataFrame, run: RunConfig) -> DataFrame:
    """What became of every raw copy, per date of the copy, next to what the fact holds for that date.

    A copy is dated before the history start, an exact repeat, superseded by
    another copy of its event, dated after the run, or staged.  Each fate is a
    difference of plain counts, so no event's copies are ever ranked as a whole.
    """
    day = F.to_date("event_timestamp").alias("event_date")
    count = F.count(F.lit(1))
    in_history = history_filter(raw_events, "event_timestamp", run.start_date)
    newest = latest_by_key(in_history, ["event_id"], ["_loaded_at"])
    parts = [
        raw_events.groupBy(day).agg(count.alias("copies"), exact_sum("revenue_usd").alias("loaded_revenue_usd")),
        in_history.groupBy(day).agg(count.alias("_in_history")),
        in_history.distinct().groupBy(day).agg(count.alias("_different")),
        newest.groupBy(day).agg(count.alias("_newest")),
        drop_future(newest, "event_timestamp", run.as_of).groupBy(day).agg(count.alias("staged")),
        fact.groupBy(F.col("date").alias("event_date")).agg(
            F.sum("ad_requests").alias("fact_requests"), exact_sum("total_revenue_usd").alias("fact_revenue_usd")
        ),
    ]
    per_date = parts[0]
    for part in parts[1:]:
        per_date = per_date.join(part, "event_date", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("_in_history", "_different", "_newest", "staged", "fact_requests")}
    return per_date.select(
        "event_date",
        "copies",
        (F.col("copies") - n["_in_history"]).alias("before_start"),
        (n["_in_history"] - n["_different"]).alias("repeated"),
        (n["_different"] - n["_newest"]).alias("superseded"),
        (n["_newest"] - n["staged"]).alias("future_dated"),
        n["staged"].alias("staged"),
        n["fact_requests"].alias("fact_requests"),
        _usd(F.col("loaded_revenue_usd")).alias("loaded_revenue_usd"),
        _usd(F.col("fact_revenue_usd")).alias("fact_revenue_usd"),
    )


def revenue_maturity(raw_events: DataFrame, ages: Sequence[int] = (0, 1, 3, 7, 10, 30)) -> DataFrame:
    """Revenue of each date as it was known some days later, and its share of the final revenue.

    The newest copy of an event on each load date holds until a later load date
    brings another, so one pass over those spells answers every age.
    """
    loaded = raw_events.withColumn("_day", F.to_date("_loaded_at"))
    newest = latest_by_key(loaded, ["event_id", "_day"], ["_loaded_at"])
    until = F.lead("_day").over(Window.partitionBy("event_id").orderBy("_day"))
    spells = newest.select("event_id", "_day", "revenue_usd", F.to_date("event_timestamp").alias("event_date"), until.alias("_until"))

    def known(age: int):
        on = F.date_add("event_date", age)
        return (F.col("_day") <= on) & (F.col("_until").isNull() | (F.col("_until") > on))

    def revenue(condition):
        return _usd(F.sum(F.when(condition, F.col("revenue_usd"))))

    sums = spells.groupBy("event_date").agg(
        revenue(F.col("_until").isNull()).alias("final_revenue_usd"),
        F.array(
            *[F.struct(F.lit(a).alias("age_days"), F.count_if(known(a)).alias("events"), revenue(known(a)).alias("revenue")) for a in ages]
        ).alias("_ages"),
    )
    dates = raw_events.select(F.to_date("event_timestamp").alias("event_date")).distinct()
    rows = dates.select("event_date", F.explode(F.array(*map(F.lit, ages))).alias("age_days"))
    found = sums.select("event_date", "final_revenue_usd", F.explode("_ages").alias("_a")).select("event_date", "final_revenue_usd", "_a.*")
    return rows.join(found, ["event_date", "age_days"], "left").select(
        "event_date",
        "age_days",
        F.coalesce("events", F.lit(0)).alias("known_events"),
        _usd(F.col("revenue")).alias("known_revenue_usd"),
        _usd(F.col("final_revenue_usd")).alias("final_revenue_usd"),
        ratio(F.col("revenue"), F.col("final_revenue_usd")).alias("known_share"),
    )
