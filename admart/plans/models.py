"""The standard model set of one run, built lazily from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.config import RunConfig, date_lit
from admart.operators.filters import date_range_filter
from admart.plans import marts, staging
from admart.session import stored
from admart.sources.raw import RawTables


class Models:
    """Staged tables, dimensions and facts of a full refresh, as DataFrames.

    Nothing runs until an action; every model is one Catalyst plan over the
    raw scans, so column pruning and filter pushdown reach the Parquet files.
    """

    def __init__(self, raw: RawTables, run: RunConfig | None = None):
        self.raw = raw
        self.run = run or RunConfig()

    @classmethod
    def read(cls, spark: SparkSession, location: str, run: RunConfig | None = None) -> "Models":
        return cls(RawTables.read(spark, location), run)

    def materialised(self) -> "Models":
        """The same models with staged events and dimensions stored once.

        For jobs that read the staged tables many times (a summary of a dozen
        audits).  Each is written as Parquet to the shared checkpoint folder, the
        events by date, so every branch reads only the columns and dates that it
        needs, and size checks see how small the dimensions are.
        """
        m = Models(self.raw, self.run)
        m.stg_events = stored(self.stg_events, "staged", partition_by="event_date")
        for name in ("dim_publishers", "stg_campaigns", "dim_campaigns", "stg_ad_units"):
            setattr(m, name, stored(getattr(self, name), "staged"))
        return m

    def on_dates(self, first: str, last: str) -> "Models":
        """The same models with only the staged events of some dates, equal to those of a full refresh.

        Copies dated otherwise matter too, as a newer one may have moved its event
        away, but only for events with a copy on these dates.  So only those
        events are staged.
        """
        m = Models(self.raw, self.run)
        there = date_range_filter(self.raw.events, "event_timestamp", first, last).select("event_id").distinct()
        copies = self.raw.events.join(there, "event_id", "left_semi")
        staged = staging.stage_events(copies, self.run, "full")
        m.stg_events = staged.filter(F.col("event_date").between(date_lit(first), date_lit(last)))
        return m

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stage_events(self.raw.events, self.run, "full")

    @cached_property
    def stg_publishers(self) -> DataFrame:
        return staging.stage_publishers(self.raw.publishers)

    @cached_property
    def dim_publishers(self) -> DataFrame:
        return marts.dim_publishers(self.stg_publishers)

    @cached_property
    def stg_campaigns(self) -> DataFrame:
        return staging.stage_campaigns(self.raw.campaigns)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return marts.dim_campaigns(self.stg_campaigns)

    @cached_property
    def stg_ad_units(self) -> DataFrame:
        return staging.stage_ad_units(self.raw.ad_units)

    @cached_property
    def dim_ad_units(self) -> DataFrame:
        return marts.dim_ad_units(self.stg_ad_units, self.dim_publishers)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_daily(self.stg_events, self.dim_publishers)

    @cached_property
    def publisher_performance(self) -> DataFrame:
        return marts.fct_publisher_performance(self.stg_events, self.dim_publishers)
