"""Monthly revenue statements per publisher: closed once, corrected only by later statements.

A statement knows what had loaded by its closing date.  It settles its own
month and all earlier ones, less what earlier statements already gave, so an
amount that was paid never changes silently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.dedup import latest_by_key
from admart.session import stored
from admart.sources.warehouse import Warehouse

STATEMENTS = "publisher_statements"
CLOSED = "closed_months"
CLOSING_DAY = 10
SETTLED = "publisher_id long, earning_month date, events long, revenue_usd decimal(38,6)"


def earned_by(raw_events: DataFrame, month: dt.date, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Events and revenue per publisher and month up to ``month``, as known on the closing day of the month after."""
    closing = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=closing_day)
    # Compared as a timestamp, the limit reaches the scan.
    known = raw_events.filter(F.col("_loaded_at") < F.lit(closing + dt.timedelta(days=1)).cast("timestamp_ntz"))
    newest = latest_by_key(known, ["event_id"], ["_loaded_at"])
    earned = newest.withColumn("earning_month", F.trunc("event_timestamp", "month")).filter(F.col("earning_month") <= F.lit(month))
    return earned.groupBy("publisher_id", "earning_month").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("decimal(38,6)").alias("revenue_usd")
    )


def _less(totals: DataFrame, given: DataFrame) -> DataFrame:
    """What ``totals`` has beyond ``given``, per publisher and earning month; rows that agree are left out."""
    taken = given.select("publisher_id", "earning_month", (-F.col("events")).alias("events"), (-F.col("revenue_usd")).alias("revenue_usd"))
    rest = totals.unionByName(taken).groupBy("publisher_id", "earning_month").agg(
        F.sum("events").alias("events"), F.sum("revenue_usd").cast("decimal(38,6)").alias("revenue_usd")
    )
    return rest.filter((F.col("events") != 0) | (F.col("revenue_usd") != 0))


def close_months(warehouse: Warehouse, raw_events: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Issue the statements of ``months`` that are not closed yet, in order; returns all statements.

    A month is closed once its rows are stored and checked, and is never written
    again.  A run that stops before that replaces the unfinished statement when
    it is repeated.  A month before the last closed one can't be closed any more.
    """
    spark = warehouse.spark
    if not warehouse.exists(STATEMENTS):
        warehouse.create(spark.createDataFrame([], f"statement_month date, {SETTLED}"), STATEMENTS, "statement_month")
    if not warehouse.exists(CLOSED):
        warehouse.create(spark.createDataFrame([], "month date"), CLOSED)
    closed = {r["month"] for r in warehouse.read(CLOSED).collect()}
    for month in sorted({m.replace(day=1) for m in months} - closed):
        if closed and month < max(closed):
            raise ValueError(f"{month:%Y-%m} comes before a month that is closed already")
        known = stored(earned_by(raw_events, month), "statement")
        earlier = warehouse.read(STATEMENTS).filter(F.col("statement_month") < F.lit(month))
        statement = _less(known, earlier).withColumn("statement_month", F.lit(month))
        warehouse.replace_dates(statement, STATEMENTS, "statement_month", [month])
        if not _less(known, warehouse.read(STATEMENTS)).isEmpty():
            raise RuntimeError(f"the statements up to {month:%Y-%m} do not add up to the revenue known at its close")
        warehouse.append(spark.createDataFrame([(month,)], "month date"), CLOSED)
        closed.add(month)
    return warehouse.read(STATEMENTS, ["statement_month", "publisher_id", "earning_month", "events", "revenue_usd"])
