"""Learned views of the traffic: click anomalies, revenue forecasts, publisher clusters.

Features are built with DataFrame aggregations (bounded per publisher and
day); fitting uses Spark ML, which trains on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.config import date_lit
from admart.functions.metrics import ratio
from admart.operators.joins import attach_row, lookup_join
from admart.session import stored

# Robust z-score above which a day is flagged, and the MAD-to-sigma factor.
ANOMALY_THRESHOLD = 3.5
MAD_SCALE = 1.4826


def daily_series(perf: DataFrame, value: str, key: str = "publisher_id") -> DataFrame:
    """``(key, date, value)`` for every date from the input's first to last date, missing days as 0.

    The grid is keys x dates, bounded by the calendar, not by the events.
    """
    per = perf.groupBy(key, "date").agg(F.sum(value).alias(value))
    span = perf.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    keys = attach_row(per.select(key).distinct(), span)
    grid = keys.select(key, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return grid.join(per, [key, "date"], "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))


def click_anomaly_model(perf: DataFrame, dim_pubs: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each publisher-day by how far its clicks deviate from the publisher's usual day.

    The model per publisher is its median daily clicks and the median
    absolute deviation (MAD), both robust to the spikes being looked for.
    score = (clicks - median) / (1.4826 * MAD), with the scale floored at 1
    click; days above ``threshold`` are anomalies.
    """
    series = daily_series(perf, "clicks")
    w = Window.partitionBy("publisher_id")
    med = F.percentile(F.col("clicks"), F.lit(0.5)).over(w)
    with_med = series.withColumn("expected_clicks", med.cast("double"))
    mad = F.percentile(F.abs(F.col("clicks") - F.col("expected_clicks")), F.lit(0.5)).over(w)
    scored = with_med.withColumn("_scale", F.greatest(mad * F.lit(MAD_SCALE), F.lit(1.0))).withColumn(
        "score", (F.col("clicks") - F.col("expected_clicks")) / F.col("_scale")
    )
    names = dim_pubs.select("publisher_id", "publisher_name")
    return lookup_join(scored, names, "publisher_id", "left").select(
        "publisher_id",
        "publisher_name",
        "date",
        F.col("clicks").cast("long").alias("clicks"),
        "expected_clicks",
        F.col("score").cast("double").alias("score"),
        (F.col("score") > F.lit(threshold)).alias("is_anomaly"),
    )


def daily_revenue_forecast(
    fact: DataFrame, horizon: int = 7, days: int = 28, last_date: dt.date | None = None
) -> DataFrame:
    """Revenue per publisher name for each of the ``horizon`` days after the fact's last date.

    Model: the median daily revenue over the trailing ``days`` days (or the
    whole history when shorter), missing days counting 0.  Daily ad revenue is heavy-tailed (a few large fills),
    and on held-out weeks the median beats the trailing mean, the last value
    and a weekday profile under absolute error.  Each publisher's history is
    at most ``days`` rows, so the exact median is a bounded aggregate.
    """
    daily = fact.groupBy("publisher_name", "date").agg(F.sum("total_revenue_usd").cast("double").alias("rev"))
    if last_date is not None:
        daily = daily.filter(F.col("date") <= date_lit(last_date))
    span = daily.agg(F.min("date").alias("_first"), F.max("date").alias("_end"))
    names = attach_row(daily.select("publisher_name").distinct(), span)
    start = F.greatest(F.date_sub("_end", days - 1), F.col("_first"))
    grid = names.select("publisher_name", F.explode(F.sequence(start, F.col("_end"))).alias("date"))
    hist = grid.join(daily, ["publisher_name", "date"], "left").withColumn("rev", F.coalesce("rev", F.lit(0.0)))
    level = hist.groupBy("publisher_name").agg(F.percentile("rev", F.lit(0.5)).cast("double").alias("forecast_revenue_usd"))
    future = names.select(
        "publisher_name", F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon))).alias("forecast_date")
    )
    return future.join(level, "publisher_name", "left").select("publisher_name", "forecast_date", "forecast_revenue_usd")


DEVICES = ["desktop", "mobile", "tablet", "ctv"]
EVENT_TYPES = ["impression", "viewable_impression", "click"]


def traffic_mix(events: DataFrame) -> DataFrame:
    """Per publisher: device and event-type shares, fill rate and country concentration."""
    dev = F.lower("device_type")
    et = F.col("event_type")
    n = F.count(F.lit(1))
    aggs = [n.alias("events")]
    aggs += [ratio(F.count_if(dev == F.lit(d)), n).alias(f"share_{d}") for d in DEVICES]
    aggs += [ratio(F.count_if(et == F.lit(t)), n).alias(f"share_{t}") for t in EVENT_TYPES]
    aggs += [ratio(F.sum("is_filled"), n).alias("fill_rate")]
    mix = events.groupBy("publisher_id").agg(*aggs)
    by_country = events.groupBy("publisher_id", F.lower("country_code").alias("c")).agg(n.alias("k"))
    conc = by_country.groupBy("publisher_id").agg(
        F.max("k").alias("_top"), F.sum("k").alias("_all"), F.count(F.lit(1)).alias("countries")
    ).select("publisher_id", ratio(F.col("_top"), F.col("_all")).alias("top_country_share"), "countries")
    return mix.join(conc, "publisher_id")


FEATURES = [*[f"share_{d}" for d in DEVICES], *[f"share_{t}" for t in EVENT_TYPES], "fill_rate", "top_country_share"]


# Events at which a publisher's own mix counts as much as the typical mix.
TYPICAL_MIX_EVENTS = 30


def publisher_traffic_clusters(events: DataFrame, dim_pubs: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster publishers by traffic mix with k-means on standardised features.

    Each publisher gets its cluster, its distance to the cluster centre and its
    ``deviation`` from the typical publisher.  ``is_unusual`` marks deviations
    beyond the mean of all publishers plus two standard deviations, so one that
    is unlike all others, and forms a cluster alone, is marked too.  Shares of
    publishers with few events are pulled towards the typical mix, as chance alone
    makes them extreme.  The features are computed once and stored.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    mix = stored(traffic_mix(events).na.fill(0.0, FEATURES).orderBy("publisher_id"), "traffic-mix")
    typical = mix.agg(*[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("sd", F.stddev))]).first()
    weight = F.col("events") / (F.col("events") + TYPICAL_MIX_EVENTS)
    scaled = F.array(*[weight * (F.col(c) - (typical[f"mean_{c}"] or 0.0)) / (typical[f"sd_{c}"] or 1.0) for c in FEATURES])
    points = mix.withColumn("_f", scaled).withColumn("features", array_to_vector("_f"))
    model = KMeans(k=max(1, min(k, mix.count())), seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])

    def length(vector: Column) -> Column:
        return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))

    placed = model.transform(points).withColumns(
        {"distance": length(F.zip_with("_f", F.get(centers, F.col("cluster")), lambda x, c: x - c)), "deviation": length(F.col("_f"))}
    )
    limit = placed.agg((F.avg("deviation") + 2 * F.coalesce(F.stddev("deviation"), F.lit(0.0))).alias("_limit"))
    flagged = attach_row(placed, limit).withColumn("is_unusual", F.col("deviation") > F.col("_limit"))
    names = dim_pubs.select("publisher_id", "publisher_name")
    return lookup_join(flagged, names, "publisher_id", "left").select(
        "publisher_id", "publisher_name", F.col("cluster").cast("int").alias("cluster"), "distance", "deviation", "is_unusual",
        "events", *FEATURES,
    )
