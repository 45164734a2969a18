"""Audits and reports on hand-made rows that make each of them fire; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from admart.plans import audits, delivery, inventory, learning, reconciliation, suspects
from admart.plans.models import Models
from admart.session import new_work_dir
from admart.sources.warehouse import Warehouse
from builders import ad_unit, campaign, event, publisher, raw_tables, ts

DAY = "2026-03-25"


def models(spark, events, **tables):
    return Models(raw_tables(spark, events, **tables))


def ids(df):
    return sorted(r.event_id for r in df.collect())


@pytest.fixture(scope="module")
def faulty(spark):
    """One clean event, and one event for each thing that can be wrong with it."""
    events = [
        event("clean"),
        event("negative", revenue="-0.500000"),
        event("orphan", campaign=99),
        event("other unit", unit="au_2_1"),
        event("other advertiser", advertiser=7),
        event("before flight", at="2026-03-02 10:00:00", campaign=2),
        event("off device", device="ctv"),
        event("off country", country="fr"),
        event("other site", site="Elsewhere.example"),
        event("idle unit", unit="au_1_2"),
        event("unknown publisher", publisher_id=5, unit=None),
    ]
    return models(
        spark,
        events,
        publishers=[publisher(), publisher(2, "Pub Two", domain="elsewhere.example")],
        campaigns=[campaign(), campaign(2, start="2026-03-10")],
        units=[ad_unit(), ad_unit("au_2_1", pid=2), ad_unit("au_1_2", active=0)],
    )


def test_each_audit_finds_its_event_alone(faulty):
    ev, m = faulty.stg_events, faulty
    assert ids(audits.audit_orphan_campaigns(ev, m.stg_campaigns)) == ["orphan"]
    assert ids(audits.audit_ad_unit_owner(ev, m.stg_ad_units)) == ["other unit"]
    assert ids(audits.audit_advertiser_mismatch(ev, m.stg_campaigns)) == ["other advertiser"]
    out = audits.audit_out_of_flight(ev, m.stg_campaigns).collect()
    assert [(r.event_id, r.days_outside) for r in out] == [("before flight", 8)]
    assert ids(audits.audit_off_target(ev, m.dim_campaigns)) == ["off country", "off device"]
    assert ids(audits.audit_domain_mismatch(ev, m.dim_publishers)) == ["other site"]
    assert ids(audits.audit_inactive_units(ev, m.stg_ad_units)) == ["idle unit"]
    negative = audits.audit_negative_revenue(ev).collect()
    assert [(r.publisher_id, r.negative_events, r.negative_revenue_usd) for r in negative] == [(1, 1, Decimal("-0.500000"))]


def test_suspects_are_stored_apart_from_the_trusted_fact(spark, faulty):
    warehouse = Warehouse(spark, new_work_dir(spark, "suspects"))
    found = {(r.event_id, r.reason) for r in suspects.isolate_suspect_traffic(warehouse, faulty).collect()}
    assert found == {
        ("negative", "negative_revenue"), ("orphan", "orphan_campaign"), ("other unit", "wrong_ad_unit"),
        ("other advertiser", "wrong_advertiser"), ("before flight", "out_of_flight"),
    }
    assert sum(r.ad_requests for r in warehouse.read("fct_trusted_events_daily").collect()) == 6


def test_burst_needs_both_many_events_and_an_unusual_day(spark):
    quiet = [event(f"q{d}", at=f"2026-03-{d:02d} 10:00:00") for d in range(10, 20)]
    burst = [event(f"b{i}", at="2026-03-21 10:00:00") for i in range(20)]
    assert [r.events for r in audits.audit_traffic_bursts(models(spark, quiet + burst).stg_events).collect()] == [20]
    assert audits.audit_traffic_bursts(models(spark, quiet + burst[1:]).stg_events).collect() == []


def test_links_count_events_of_both_kinds_and_need_enough_of_them(spark):
    owners = [publisher(i, f"Pub {i}", domain=f"site{i}.example") for i in range(1, 5)]
    events = [event("a", site="site2.example"), event("b", site="SITE2.example"), event("c", site="site1.example", unit="au_2_1")]
    events += [event(f"few{i}", publisher_id=3, site="site4.example", unit=None) for i in range(2)]
    m = models(spark, events, publishers=owners, units=[ad_unit(), ad_unit("au_2_1", pid=2)])
    links = inventory.inventory_links(
        audits.audit_ad_unit_owner(m.stg_events, m.stg_ad_units), audits.audit_domain_mismatch(m.stg_events, m.dim_publishers), m.dim_publishers
    )
    assert sorted(map(tuple, inventory.linked_inventory_groups(links, 3).collect())) == [(1, 1, 2), (2, 1, 2)]


def test_publisher_unlike_all_others_is_unusual_and_one_with_few_events_is_not(spark):
    events = [event(f"{p}-{i}", publisher_id=p, device=("desktop", "mobile")[(i + p) % 2], filled=int(i % 3 > 0)) for p in range(1, 21) for i in range(60)]
    events += [event(f"odd-{i}", event_type="click", publisher_id=50, device="ctv", country=f"c{i}", filled=0) for i in range(200)]
    events += [event("single", publisher_id=60, device="tablet")]
    m = models(spark, events)
    for shuffled in (m.stg_events, m.stg_events.repartition(5, "event_id")):
        out = learning.publisher_traffic_clusters(shuffled, m.dim_publishers).collect()
        assert [r.publisher_id for r in out if r.is_unusual] == [50] and len(out) == 22


def test_fill_rate_at_the_limit_is_no_drop(spark):
    def hour(day, filled, n=12):
        return [event(f"{day}-{i}", at=f"2026-03-{day} 10:{i:02d}:00", filled=int(i < filled)) for i in range(n)]

    rows = delivery.hourly_fill_rate_drops(models(spark, hour(10, 12) + hour(17, 9) + hour(18, 6) + hour(28, 0)).stg_events).collect()
    got = {r.bucket_start.day: (r.baseline_requests, r.is_drop) for r in rows}
    assert got == {10: (0, False), 17: (12, False), 18: (12, True), 28: (0, False)}


def test_ad_unit_traffic_is_matched_with_the_version_in_force(spark):
    units = [ad_unit(created="2026-03-05 00:00:00"), ad_unit(active=0, created="2026-03-10 00:00:00"), ad_unit(active=0, created="2026-03-12 00:00:00")]
    events = [event(str(d), at=f"2026-03-{d:02d} 00:00:00") for d in (4, 5, 10, 13)]
    row = delivery.ad_unit_lifecycle(models(spark, events).stg_events, raw_tables(spark, units=units + [ad_unit("unused")]).ad_units).filter("events > 0").first()
    assert (row.first_created_at, row.inactive_since) == (ts("2026-03-05"), ts("2026-03-10"))
    assert (row.events, row.events_before_creation, row.events_while_inactive) == (4, 1, 2)


def test_newest_match_without_a_viewer_leaves_none(spark):
    viewers = spark.createDataFrame(
        [("a", 1, ts(DAY)), ("b", 1, ts(DAY)), ("c", 2, ts(DAY)), ("c", None, ts("2026-03-26"))], "event_id string, viewer_id long, matched_at timestamp_ntz"
    )
    row = delivery.campaign_reach_frequency(models(spark, [event(i) for i in "abcd"]).stg_events, viewers).first()
    assert tuple(row) == (1, 4, 2, 1, 2.0, 2)


def test_every_copy_has_one_fate_and_revenue_matures_with_corrections(spark):
    late = event("a", revenue="3.000000", at=f"{DAY} 10:00:00", loaded="2026-03-27 00:00:00")
    first = event("a", revenue="1.000000", at=f"{DAY} 10:00:00")
    m = models(spark, [first, first, late, event("old", at="2026-02-01 00:00:00"), event("new", at="2026-04-02 00:00:00", loaded=DAY)])
    rows = {str(r.event_date): tuple(r)[1:8] for r in reconciliation.reconcile_raw_to_fact(m.raw.events, m.fact, m.run).collect()}
    assert rows == {DAY: (3, 0, 1, 1, 0, 1, 1), "2026-02-01": (1, 1, 0, 0, 0, 0, 0), "2026-04-02": (1, 0, 0, 0, 1, 0, 0)}
    known = reconciliation.revenue_maturity(m.raw.events).filter(f"event_date = '{DAY}'").orderBy("age_days").collect()
    assert [float(r.known_revenue_usd) for r in known] == [1, 1, 3, 3, 3, 3] and known[0].event_date == dt.date(2026, 3, 25)
    assert all(r.final_revenue_usd == 3 for r in known)
