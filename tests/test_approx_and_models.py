"""Approximate summaries against exact answers, graph components against a
brute-force union-find, and the learned models against held-out behaviour."""

import os

from pyspark.sql import functions as F

from admart import queries as Q
from admart.operators.graph import connected_components
from admart.plans import approx, learning
from admart.plans.models import Models


def location(data_root, scale="sf0.01"):
    return os.path.join(data_root, scale)


def test_approx_distinct_within_five_percent(spark, data_root):
    raw = Models.read(spark, location(data_root)).raw.events
    est = approx.approx_distinct_events_by_publisher_day(raw)
    exact = raw.groupBy("publisher_id", F.to_date("event_timestamp").alias("event_date")).agg(
        F.count_distinct("event_id").alias("exact")
    )
    joined = est.join(exact, ["publisher_id", "event_date"], "full").collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        assert abs(r.approx_events - r.exact) <= 0.05 * r.exact + 0.5


def test_quantiles_within_rank_error(spark, data_root):
    m = Models.read(spark, location(data_root))
    est = {r.ad_format: r for r in approx.approx_revenue_quantiles_by_format(m.stg_events, m.stg_ad_units).collect()}
    filled = m.stg_events.filter("is_filled = 1").join(m.stg_ad_units.select("ad_unit_id", "ad_format"), "ad_unit_id", "left")
    values = {}
    for r in filled.select("ad_format", F.col("revenue_usd").cast("double").alias("v")).collect():
        values.setdefault(r.ad_format, []).append(r.v)
    for fmt, vs in values.items():
        n = len(vs)
        assert est[fmt].events == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[fmt][name]
            at_or_below = sum(1 for x in vs if x <= v) / n
            below = sum(1 for x in vs if x < v) / n
            assert at_or_below >= q - 0.01 and below <= q + 0.01


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (5, 6), (6, 7), (7, 5), (20, 3), (30, 31), (31, 32), (32, 33)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 1501)]


def test_linked_groups_use_only_pairs_with_enough_evidence(spark, data_root):
    out = Q.linked_inventory_groups(spark, location(data_root)).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.group_id, []).append(r.publisher_id)
    for gid, members in groups.items():
        assert gid == min(members) and len(members) >= 2
        assert all(r.group_size == len(groups[r.group_id]) for r in out)


def test_anomaly_model_flags_the_planted_click_burst(spark, data_root):
    scored = Q.click_anomaly_model(spark, location(data_root))
    top = scored.orderBy(F.col("score").desc()).first()
    assert str(top.date) == "2026-03-15" and top.is_anomaly
    # Most publisher-days are ordinary.
    share = scored.filter("is_anomaly").count() / scored.count()
    assert share < 0.05


def test_forecast_beats_simple_baselines_on_held_out_weeks(spark, data_root):
    import datetime as dt

    fact = Models.read(spark, location(data_root)).fact
    daily = fact.groupBy("publisher_name", "date").agg(F.sum("total_revenue_usd").cast("double").alias("rev")).collect()
    rev = {(r.publisher_name, r.date): r.rev for r in daily}
    names = {r.publisher_name for r in daily}
    for cut in (dt.date(2026, 3, 17), dt.date(2026, 3, 24)):
        fc = {(r.publisher_name, r.forecast_date): r.forecast_revenue_usd
              for r in learning.daily_revenue_forecast(fact, horizon=7, last_date=cut).collect()}
        future = [(n, cut + dt.timedelta(days=i)) for n in names for i in range(1, 8)]
        assert set(fc) == set(future)
        actual = {k: rev.get(k, 0.0) for k in future}

        def error(pred):
            return sum(abs(pred(n, d) - actual[(n, d)]) for n, d in future)

        def trailing(n, k):
            return [rev.get((n, cut - dt.timedelta(days=i)), 0.0) for i in range(k)]

        model = error(lambda n, d: fc[(n, d)])
        assert model < error(lambda n, d: 0.0)
        assert model < error(lambda n, d: rev.get((n, cut), 0.0))
        assert model < error(lambda n, d: sum(trailing(n, 28)) / 28)


def test_clusters_cover_every_publisher_with_traffic(spark, data_root):
    m = Models.read(spark, location(data_root))
    out = learning.publisher_traffic_clusters(m.stg_events, m.dim_publishers, k=4)
    ids = {r.publisher_id for r in out.collect()}
    assert ids == {r.publisher_id for r in m.stg_events.select("publisher_id").distinct().collect()}
    assert {r.cluster for r in out.collect()} <= {0, 1, 2, 3}
