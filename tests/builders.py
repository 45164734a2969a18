"""Small hand-built raw tables for edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from admart.sources.raw import RawTables
from admart.sources.schemas import AD_EVENTS, AD_UNITS, CAMPAIGNS, PUBLISHERS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def event(event_id="e1", event_type="impression", at="2026-03-25 10:00:00", publisher_id=1,
          site="site1.example", unit="au_1_1", campaign=1, advertiser=1, device="desktop",
          country="US", browser="Chrome", revenue="0.010000", floor="0.002000", filled=1,
          loaded=None):
    loaded = loaded or at
    return (event_id, event_type, ts(at), publisher_id, site, unit, campaign, advertiser, device, country,
            browser, Decimal(revenue), Decimal(floor), filled, ts(loaded))


def publisher(pid=1, name="Pub One", category="gaming", domain="Site1.example", manager="am_001",
              country="us", created="2023-01-01 00:00:00", updated="2023-06-01 00:00:00"):
    return (pid, name, category, domain, manager, country, ts(created), ts(updated))


def campaign(cid=1, name="Camp", advertiser=1, adv_name="Adv", start="2026-03-01", end="2026-03-31",
             budget="1000.00", status="active", devices="desktop,mobile", countries="US,GB",
             created="2026-01-01 00:00:00"):
    return (cid, name, advertiser, adv_name, dt.date.fromisoformat(start), dt.date.fromisoformat(end),
            Decimal(budget), status, devices, countries, ts(created))


def ad_unit(uid="au_1_1", pid=1, name="unit", fmt="display", size="728x90", placement="above_fold",
            active=1, created="2023-02-01 09:30:00"):
    return (uid, pid, name, fmt, size, placement, active, ts(created))


def raw_tables(spark, events=(), publishers=None, campaigns=None, units=None) -> RawTables:
    return RawTables(
        events=spark.createDataFrame(list(events), AD_EVENTS),
        publishers=spark.createDataFrame(list(publishers if publishers is not None else [publisher()]), PUBLISHERS),
        campaigns=spark.createDataFrame(list(campaigns if campaigns is not None else [campaign()]), CAMPAIGNS),
        ad_units=spark.createDataFrame(list(units if units is not None else [ad_unit()]), AD_UNITS),
    )
