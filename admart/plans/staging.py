"""Staging models: cleaned, deduplicated copies of the raw tables.

Order matters for events: the date filter runs before deduplication and the
future filter after it, so a newest copy dated after the run removes the
event instead of letting an older copy take its place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.config import PUBLISHER_HISTORY_START, RunConfig, date_lit, ts_ntz
from admart.functions.cleaning import clean_event_columns, clean_publisher_columns
from admart.operators.dedup import latest_by_key, tiebreak_order
from admart.operators.filters import date_range_filter, drop_future, history_filter


def stage_events(
    raw_events: DataFrame,
    run: RunConfig,
    mode: str = "full",
    dates: tuple[str | dt.date, str | dt.date] | None = None,
) -> DataFrame:
    """Staged events.

    mode "full":        copies dated on or after ``run.start_date``.
    mode "incremental": copies dated in the lookback window of ``run``.
    ``dates``:          an explicit inclusive date range (a backfill).

    Then the newest copy per event_id wins (latest ``_loaded_at``, ties to
    the greatest other columns), winners after ``run.as_of`` are dropped and
    the cleaning rules are applied.
    """
    if dates is not None:
        scoped = date_range_filter(raw_events, "event_timestamp", *dates)
    elif mode == "incremental":
        scoped = date_range_filter(raw_events, "event_timestamp", *run.window)
    elif mode == "full":
        scoped = history_filter(raw_events, "event_timestamp", run.start_date)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    newest = latest_by_key(scoped, ["event_id"], ["_loaded_at"])
    return drop_future(newest, "event_timestamp", run.as_of).select(*clean_event_columns())


# One bit of a long for each run.
MOST_RUNS = 60
RUNS = "runs"


def stage_runs(raw_events: DataFrame, runs: Sequence[tuple[RunConfig, dt.date, dt.date]]) -> DataFrame:
    """The staged events of up to ``MOST_RUNS`` runs, found in one pass over the raw copies.

    Each run is given with the first and last event date that it stages, and
    sees the copies loaded by its ``as_of``.  Bit i of the column ``runs`` tells
    whether run i keeps the row: it sees that copy, but none that is newer.
    ``staged_by`` gives the rows of one run, equal to those of ``stage_events``.
    """
    day, loaded, at = F.to_date("event_timestamp"), F.col("_loaded_at"), F.col("event_timestamp")

    def bits(holds: list[Column]) -> Column:
        return reduce(Column.bitwiseOR, [F.when(h, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, h in enumerate(holds)])

    seen = bits([day.between(date_lit(lo), date_lit(hi)) & (loaded <= ts_ntz(run.as_of)) for run, lo, hi in runs])
    newer = Window.partitionBy("event_id").orderBy(*tiebreak_order(raw_events, ["event_id"], ["_loaded_at"])).rowsBetween(Window.unboundedPreceding, -1)
    copies = raw_events.withColumn("_seen", seen).filter(F.col("_seen") != 0)
    kept = copies.withColumn("_newer", F.coalesce(F.bit_or("_seen").over(newer), F.lit(0)))
    past = bits([at <= ts_ntz(run.as_of) for run, _, _ in runs])
    wins = F.col("_seen").bitwiseAND(F.bitwise_not("_newer")).bitwiseAND(past)
    return kept.select(*clean_event_columns(), wins.alias(RUNS)).filter(F.col(RUNS) != 0)


def staged_by(staged: DataFrame, run: int) -> DataFrame:
    """The rows of ``stage_runs`` that its run number ``run`` stages."""
    return staged.filter(F.col(RUNS).bitwiseAND(F.lit(1 << run)) != 0).drop(RUNS)


def stage_publishers(raw_publishers: DataFrame, history_start: str = PUBLISHER_HISTORY_START) -> DataFrame:
    """Newest publisher version updated on or after ``history_start``, cleaned."""
    recent = history_filter(raw_publishers, "updated_at", history_start)
    return latest_by_key(recent, ["publisher_id"], ["updated_at"]).select(*clean_publisher_columns())


def stage_campaigns(raw_campaigns: DataFrame) -> DataFrame:
    """Newest stored version of each campaign, values unchanged."""
    return latest_by_key(raw_campaigns, ["campaign_id"], ["created_at"]).select(*raw_campaigns.columns)


def stage_ad_units(raw_ad_units: DataFrame) -> DataFrame:
    """Newest version of each ad unit (full timestamp precision), creation narrowed to a date."""
    newest = latest_by_key(raw_ad_units, ["ad_unit_id"], ["created_at"])
    return newest.select(
        *[c for c in raw_ad_units.columns if c != "created_at"],
        F.to_date("created_at").alias("created_at"),
    )


def rebase_dates(df: DataFrame, cols: list[str], anchor: str, as_of: str) -> DataFrame:
    """Shift date columns by the days from ``anchor`` to ``as_of`` (negative when earlier).

    Used to line a stored campaign set up with a new run date: flight lengths
    and the order of dates are unchanged.
    """
    shift = (dt.date.fromisoformat(as_of) - dt.date.fromisoformat(anchor)).days
    return df.withColumns({c: F.date_add(F.col(c), F.lit(shift)) for c in cols})
