"""Laws the queries must keep on real tables: conservation and consistency across grains."""

import os

from pyspark.sql import functions as F

from admart import queries as Q
from admart.plans import reports
from admart.plans.models import Models


def location(data_root):
    return os.path.join(data_root, "odd")


def test_fact_conserves_requests_and_revenue(spark, data_root):
    m = Models.read(spark, location(data_root))
    staged = m.stg_events.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue_usd").alias("rev")).first()
    fact = m.fact.agg(F.sum("ad_requests").alias("n"), F.sum("total_revenue_usd").alias("rev")).first()
    assert staged.n == fact.n and staged.rev == fact.rev


def test_metrics_at_a_grain_sum_to_the_filtered_totals(spark, data_root):
    m = Models.read(spark, location(data_root))
    us = F.col("country_code") == F.lit("us")
    by = reports.metric_query(m.fact, dims=["date", "device_type"], where=us)
    total = reports.metric_query(m.fact, where=us).first()
    sums = by.agg(*[F.sum(c).alias(c) for c in ["ad_requests", "filled_impressions", "impressions", "clicks"]]).first()
    for c in ["ad_requests", "filled_impressions", "impressions", "clicks"]:
        assert sums[c] == total[c]


def test_drilled_events_add_up_to_their_fact_rows(spark, data_root):
    events = Q.drill_to_events(spark, location(data_root))
    per_key = {
        r.unique_key: (r.n, r.rev)
        for r in events.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue_usd").alias("rev")).collect()
    }
    m = Models.read(spark, location(data_root))
    chosen = m.fact.filter(
        (F.col("date") == F.lit("2026-03-15").cast("date"))
        & (F.col("browser") == F.lit("Samsung Internet"))
        & (F.col("country_code") == F.lit("br"))
    ).collect()
    assert chosen
    by_key = {}
    for r in chosen:
        n, rev = by_key.get(r.unique_key, (0, 0))
        by_key[r.unique_key] = (n + r.ad_requests, rev + r.total_revenue_usd)
    assert per_key == by_key


def test_incremental_window_matches_full_refresh_inside_the_window(spark, data_root):
    loc = location(data_root)
    inc = Q.stage_events_incremental(spark, loc)
    window = (F.col("event_date") >= F.lit("2026-03-21").cast("date"))
    # Inside the window, run 2 saw exactly the copies a full refresh limited to the window sees.
    from admart.operators.filters import loaded_by
    from admart.plans import staging

    m = Models.read(spark, loc)
    full_window = staging.stage_events(loaded_by(m.raw.events, Q.DEFAULT_RUN.as_of), Q.DEFAULT_RUN, "incremental")
    got = sorted(map(tuple, inc.filter(window).collect()))
    assert got == sorted(map(tuple, full_window.collect()))
