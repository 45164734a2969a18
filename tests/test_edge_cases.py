"""Hand-written cases for the staging and fact rules."""

import datetime as dt

from pyspark.sql import functions as F

from admart.config import RunConfig
from admart.functions.cleaning import FACT_KEY_PARTS, surrogate_key
from admart.plans import marts, reports, staging
from admart.plans.models import Models
from builders import event, publisher, raw_tables

RUN = RunConfig(as_of="2026-03-29 12:00:00", start_date="2026-03-02", lookback_days=10)


def staged_ids(spark, events, mode="full", run=RUN):
    raw = raw_tables(spark, events)
    return sorted(r.event_id for r in staging.stage_events(raw.events, run, mode).collect())


def test_lookback_window_has_eleven_dates_both_ends_included(spark):
    events = [event("late18", at="2026-03-18 23:59:59"), event("first19", at="2026-03-19 00:00:00"),
              event("asof", at="2026-03-29 12:00:00")]
    assert staged_ids(spark, events, "incremental") == ["asof", "first19"]
    assert RUN.window == (dt.date(2026, 3, 19), dt.date(2026, 3, 29))


def test_future_filter_keeps_as_of_exactly(spark):
    events = [event("at", at="2026-03-29 12:00:00"), event("after", at="2026-03-29 12:00:00.001")]
    assert staged_ids(spark, events) == ["at"]


def test_future_newest_copy_drops_event_in_full_but_not_incremental(spark):
    events = [event("x", at="2026-03-25 10:00:00", loaded="2026-03-25 11:00:00"),
              event("x", at="2026-03-31 10:00:00", loaded="2026-03-26 11:00:00")]
    assert staged_ids(spark, events, "full") == []
    run = RunConfig(as_of="2026-03-29 12:00:00", start_date="2026-03-02", lookback_days=4)
    # The newer copy is dated outside an incremental window ending on the 29th.
    rows = staging.stage_events(raw_tables(spark, events).events, run, "incremental").collect()
    assert [(r.event_id, r.event_date) for r in rows] == [("x", dt.date(2026, 3, 25))]


def test_tie_on_load_time_has_one_winner_whatever_the_input_order(spark):
    a = event("t", revenue="0.500000", loaded="2026-03-25 12:00:00")
    b = event("t", revenue="0.900000", loaded="2026-03-25 12:00:00")
    for rows in ([a, b], [b, a]):
        out = staging.stage_events(raw_tables(spark, rows).events, RUN).collect()
        assert [str(r.revenue_usd) for r in out] == ["0.900000"]


def test_cleaning_rules(spark):
    rows = [event("c", event_type="Click ", campaign=0, advertiser=0, country="Gb", filled=None)]
    r = staging.stage_events(raw_tables(spark, rows).events, RUN).collect()[0]
    assert (r.event_type, r.campaign_id, r.advertiser_id, r.country_code, r.is_filled) == ("click ", None, None, "gb", 0)
    assert r.event_month == dt.date(2026, 3, 1)


def fact_of(spark, events, publishers=None):
    m = Models(raw_tables(spark, events, publishers), RUN)
    return m.fact


def test_key_parts_without_separator_collide(spark):
    rows = [event("a", campaign=1, advertiser=11), event("b", campaign=11, advertiser=1)]
    fact = fact_of(spark, rows).collect()
    assert len(fact) == 2 and len({r.unique_key for r in fact}) == 1
    sep = fact_of(spark, rows).withColumn("k2", surrogate_key(FACT_KEY_PARTS, "|")).collect()
    assert len({r.k2 for r in sep}) == 2


def test_same_named_publishers_merge_and_unknown_publisher(spark):
    pubs = [publisher(1, "Twin"), publisher(2, "Twin", domain="Site2.example")]
    rows = [event("a", publisher_id=1), event("b", publisher_id=2), event("c", publisher_id=99)]
    fact = {r.publisher_name: r for r in fact_of(spark, rows, pubs).collect()}
    assert fact["Twin"].ad_requests == 2
    assert fact["unknown"].publisher_category is None


def test_null_dimension_merges_with_real_unknown(spark):
    rows = [event("a", device=None), event("b", device="unknown")]
    fact = fact_of(spark, rows).collect()
    assert [(r.device_type, r.ad_requests) for r in fact] == [("unknown", 2)]


def test_measures_cover_all_event_types(spark):
    rows = [event("a", event_type="impression", filled=0, revenue="0"), event("b", event_type="click")]
    r = fact_of(spark, rows).groupBy().sum(
        "ad_requests", "total_filled_impressions", "impressions", "clicks"
    ).collect()[0]
    assert tuple(r) == (2, 1, 1, 1)


def test_fill_rate_is_a_ratio_of_sums(spark):
    rows = [event("a", publisher_id=1, filled=1)] + [
        event(f"z{i}", publisher_id=2, site="site2.example", filled=0, revenue="0") for i in range(9)
    ]
    pubs = [publisher(1, "One"), publisher(2, "Two")]
    fact = fact_of(spark, rows, pubs)
    assert reports.metric_query(fact, ["fill_rate"]).collect()[0].fill_rate == 0.1
    empty = reports.metric_query(fact.filter(F.lit(False)))
    r = empty.collect()[0]
    assert r.fill_rate is None and r.ad_requests == 0 and str(r.revenue_usd) == "0.00"


def test_publisher_staging_filters_old_versions_and_keeps_other_categories(spark):
    pubs = [publisher(1, "Old", updated="2022-12-31 00:00:00"), publisher(2, "Pc", category="pc_gaming"),
            publisher(3, "Mob", category="mobile_gaming"), publisher(4, "MixedCase", category="Mobile_Gaming")]
    raw = raw_tables(spark, [], pubs)
    out = {r.publisher_id: r.publisher_category for r in staging.stage_publishers(raw.publishers).collect()}
    assert out == {2: "pc_gaming", 3: "mobile gaming", 4: "Mobile_Gaming"}


def test_newest_campaign_and_unit_versions_win(spark):
    from builders import ad_unit, campaign

    raw = raw_tables(
        spark,
        [],
        campaigns=[campaign(1, end="2026-03-10", created="2026-01-01 00:00:00"),
                   campaign(1, end="2026-04-10", created="2026-02-01 00:00:00")],
        units=[ad_unit("u", active=1, created="2023-02-01 09:00:00"),
               ad_unit("u", active=0, created="2023-02-01 17:00:00")],
    )
    assert [r.campaign_end_date for r in staging.stage_campaigns(raw.campaigns).collect()] == [dt.date(2026, 4, 10)]
    units = staging.stage_ad_units(raw.ad_units).collect()
    assert [(u.is_active, u.created_at) for u in units] == [(0, dt.date(2023, 2, 1))]


def test_targeting_lists_split_trim_and_drop_empty_items(spark):
    from builders import campaign

    raw = raw_tables(spark, [], campaigns=[campaign(1, devices=" desktop, Mobile ,,", countries=""),
                                           campaign(2, devices=None, countries="US")])
    out = {r.campaign_id: (r.targeting_device_types, r.targeting_countries)
           for r in marts.dim_campaigns(staging.stage_campaigns(raw.campaigns)).collect()}
    assert out == {1: (["desktop", "Mobile"], []), 2: (None, ["US"])}


def test_two_level_rollup_equals_single_aggregation(spark, data_root):
    import os

    m = Models.read(spark, os.path.join(data_root, "odd"))
    one = m.fact
    two = marts.fact_daily_two_level(m.stg_events, m.dim_publishers)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_metric_aliases_and_lookback_filter(spark):
    from admart.operators.filters import lookback_filter

    rows = [event("a", at="2026-03-18 23:00:00"), event("b", at="2026-03-19 01:00:00")]
    raw = raw_tables(spark, rows)
    kept = lookback_filter(raw.events, "event_timestamp", "2026-03-29 12:00:00", 10)
    assert [r.event_id for r in kept.collect()] == ["b"]
    fact = Models(raw, RUN).fact
    r = reports.metric_query(fact, ["sum_revenue", "sum_clicks"]).collect()[0]
    assert str(r.sum_revenue) == "0.02" and r.sum_clicks == 0


def test_distributed_rank_matches_the_definition(spark):
    from admart.operators.ranking import distributed_rank

    values = [5.0, 3.0, 3.0, 9.0, 1.0, 9.0, 7.0, 3.0, 0.5] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(4)
    got = {r.id: r.rank for r in distributed_rank(df, "v", "rank").collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if w > v)
