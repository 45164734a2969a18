"""Monthly statements: corrections go into later ones, closed ones never change."""

import datetime as dt
from decimal import Decimal

import pytest

from admart.plans.statements import STATEMENTS, close_months
from admart.session import new_work_dir
from admart.sources.schemas import AD_EVENTS
from admart.sources.warehouse import Warehouse
from builders import event

FEB, MARCH, APRIL = (dt.date(2026, m, 1) for m in (2, 3, 4))
EVENTS = [
    event("kept", at="2026-02-20 10:00:00", revenue="1.000000"),
    event("kept", at="2026-02-20 10:00:00", revenue="1.000000"),
    event("corrected", at="2026-02-21 10:00:00", revenue="2.000000"),
    event("corrected", at="2026-02-21 10:00:00", revenue="5.000000", loaded="2026-03-11 00:00:00"),
    event("on the closing day", at="2026-02-22 10:00:00", revenue="0.500000", loaded="2026-03-10 23:59:59"),
    event("moved", at="2026-02-28 10:00:00", revenue="3.000000"),
    event("moved", at="2026-03-02 10:00:00", revenue="3.000000", loaded="2026-03-20 10:00:00"),
    event("no publisher", at="2026-03-05 10:00:00", publisher_id=None, revenue="0.250000"),
]


def amounts(df):
    return {tuple(r)[:3]: (r.events, r.revenue_usd) for r in df.collect()}


def test_later_statements_carry_corrections_and_closed_ones_stay(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-statements"))
    raw = spark.createDataFrame(EVENTS, AD_EVENTS)
    first = amounts(close_months(wh, raw, [FEB]))
    assert first == {(FEB, 1, FEB): (4, Decimal("6.5"))}
    both = amounts(close_months(wh, raw, [MARCH, FEB]))
    assert both == first | {
        (MARCH, 1, FEB): (-1, Decimal(0)), (MARCH, 1, MARCH): (1, Decimal(3)), (MARCH, None, MARCH): (1, Decimal("0.25")),
    }
    # Copies that load after the close, even with an old load time, change no closed statement.
    more = raw.union(spark.createDataFrame([event("very late", at="2026-02-03 10:00:00", revenue="9.000000")], AD_EVENTS))
    assert amounts(close_months(wh, more, [FEB, MARCH])) == both
    assert amounts(close_months(wh, more, [APRIL])) == both | {(APRIL, 1, FEB): (1, Decimal(9))}
    with pytest.raises(ValueError, match="2026-01"):
        close_months(wh, more, [dt.date(2026, 1, 1)])


def test_a_statement_that_stopped_before_its_close_is_replaced(spark, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "test-statements"))
    raw = spark.createDataFrame(EVENTS, AD_EVENTS)
    whole = wh.replace_dates

    def lose_rows(df, table, column, dates, sort_by=()):
        whole(df.limit(0 if table == STATEMENTS else 1), table, column, dates, sort_by)

    monkeypatch.setattr(wh, "replace_dates", lose_rows)
    with pytest.raises(RuntimeError, match="do not add up"):
        close_months(wh, raw, [FEB])
    monkeypatch.setattr(wh, "replace_dates", whole)
    assert amounts(close_months(wh, raw, [FEB])) == {(FEB, 1, FEB): (4, Decimal("6.5"))}
