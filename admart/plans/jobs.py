"""Jobs that store tables: full refresh, incremental runs, backfill, the daily
schedule, a replay of past schedules, and the data tests after a build.

Every write is repeatable: whole tables are recreated, date ranges are
replaced by dropping their partitions and appending the recomputed rows.  A
job stopped at any point can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.config import RunConfig, date_lit, ts_ntz
from admart.operators.filters import loaded_by
from admart.plans import marts, quality, staging
from admart.session import stored
from admart.sources.raw import RawTables
from admart.sources.schemas import FACT_COLUMNS, STAGED_EVENT_COLUMNS
from admart.sources.warehouse import Warehouse

EVENTS = "stg_ad_events"
FACT = "fct_ad_events_daily"
PERFORMANCE = "fct_publisher_performance"
TEST_RESULTS = "data_test_results"
RUN_STATUS = "run_status"
REPLAY_PROGRESS = "replay_progress"
REPAIRED = "repaired_dates"
DIMENSION_TABLES = ["stg_publishers", "dim_publishers", "stg_campaigns", "stg_ad_units", "dim_campaigns", "dim_ad_units"]
MODEL_TABLES = [EVENTS, "stg_publishers", "dim_publishers", "stg_campaigns", "stg_ad_units", FACT]

EVENT_SORT = ["event_date", "publisher_id", "ad_unit_id"]
FACT_SORT = ["date", "site_domain", "device_type"]


@dataclass
class Mart:
    """The stored models of one warehouse, fed from one set of raw tables."""

    warehouse: Warehouse
    raw: RawTables

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def visible(self, run: RunConfig, loaded_only: bool) -> DataFrame:
        """Raw event copies a run works on.

        ``loaded_only`` limits them to copies loaded at or before ``run.as_of``:
        what a run at that time could have seen, used to replay or simulate
        past runs over a table that has since received later loads.
        """
        return loaded_by(self.raw.events, run.as_of) if loaded_only else self.raw.events

    # ---- dimensions ---------------------------------------------------------------
    def build_dimensions(self, only: Iterable[str] | None = None) -> None:
        """Recreate the staged and dimension tables from all raw dimension rows.

        ``only`` limits the rebuild to the named tables (with what they are
        built from), for jobs that read just some of them.
        """
        wanted = set(only) if only is not None else set(DIMENSION_TABLES)
        needs = {
            "dim_publishers": {"stg_publishers"},
            "dim_campaigns": {"stg_campaigns"},
            "dim_ad_units": {"stg_ad_units", "stg_publishers", "dim_publishers"},
        }
        for t in list(wanted):
            wanted |= needs.get(t, set())
        wh = self.warehouse
        if "stg_publishers" in wanted:
            stg_pubs = wh.replace_table(
                staging.stage_publishers(self.raw.publishers), "stg_publishers", sort_by=["publisher_id"]
            )
        if "dim_publishers" in wanted:
            dim_pubs = wh.replace_table(marts.dim_publishers(stg_pubs), "dim_publishers", sort_by=["publisher_id"])
        if "stg_campaigns" in wanted:
            stg_camps = wh.replace_table(
                staging.stage_campaigns(self.raw.campaigns), "stg_campaigns", sort_by=["advertiser_id", "campaign_id"]
            )
        if "dim_campaigns" in wanted:
            wh.replace_table(marts.dim_campaigns(stg_camps), "dim_campaigns", sort_by=["campaign_id"])
        if "stg_ad_units" in wanted:
            stg_units = wh.replace_table(
                staging.stage_ad_units(self.raw.ad_units), "stg_ad_units", sort_by=["publisher_id", "ad_unit_id"]
            )
        if "dim_ad_units" in wanted:
            wh.replace_table(marts.dim_ad_units(stg_units, dim_pubs), "dim_ad_units", sort_by=["ad_unit_id"])

    # ---- events --------------------------------------------------------------------
    def full_events(self, run: RunConfig, loaded_only: bool = False) -> DataFrame:
        """Recreate staged events from every copy dated from ``run.start_date``."""
        df = staging.stage_events(self.visible(run, loaded_only), run, "full")
        return self.warehouse.replace_table(self.warehouse.in_parts(df), EVENTS, "event_date", EVENT_SORT, gathered=True)

    def incremental_events(self, run: RunConfig, loaded_only: bool = False) -> DataFrame:
        """Replace the lookback window's dates of staged events."""
        df = staging.stage_events(self.visible(run, loaded_only), run, "incremental")
        self.warehouse.replace_date_range(self.warehouse.in_parts(df), EVENTS, "event_date", *run.window, sort_by=EVENT_SORT, gathered=True)
        return self.events()

    def backfill_events(
        self, run: RunConfig, lo: str | dt.date, hi: str | dt.date, loaded_only: bool = False
    ) -> DataFrame:
        """Recompute an explicit past date range of staged events and replace it."""
        df = staging.stage_events(self.visible(run, loaded_only), run, dates=(lo, hi))
        self.warehouse.replace_date_range(self.warehouse.in_parts(df), EVENTS, "event_date", lo, hi, sort_by=EVENT_SORT, gathered=True)
        return self.events()

    def events(self) -> DataFrame:
        return self.warehouse.read(EVENTS, STAGED_EVENT_COLUMNS)

    # ---- facts ----------------------------------------------------------------------
    def dim_publishers(self) -> DataFrame:
        return self.warehouse.read("dim_publishers")

    def full_fact(self) -> DataFrame:
        """Recreate the daily fact from the stored staged events."""
        df = marts.fact_daily(self.events(), self.dim_publishers(), self.warehouse.parts_per_date(EVENTS))
        return self.warehouse.replace_table(df, FACT, "date", FACT_SORT, gathered=True)

    def incremental_fact(self, run: RunConfig) -> DataFrame:
        """Replace the lookback window's dates of the fact from the stored staged rows."""
        lo, hi = run.window
        staged = self.events().filter(F.col("event_date").between(date_lit(lo), date_lit(hi)))
        df = marts.fact_daily(staged, self.dim_publishers(), self.warehouse.parts_per_date(EVENTS))
        self.warehouse.replace_date_range(df, FACT, "date", lo, hi, sort_by=FACT_SORT, gathered=True)
        return self.fact()

    def fact(self) -> DataFrame:
        return self.warehouse.read(FACT, FACT_COLUMNS)

    def full_performance(self) -> DataFrame:
        df = marts.fct_publisher_performance(self.events(), self.dim_publishers())
        return self.warehouse.replace_table(df, PERFORMANCE, "date", ["date", "publisher_id"])

    # ---- tests and status -------------------------------------------------------------
    def models(self) -> dict[str, DataFrame]:
        return {t: self.warehouse.read(t) for t in MODEL_TABLES if self.warehouse.exists(t)}

    def build_model(self, table: str, run: RunConfig) -> DataFrame:
        """Build one stored model (and what it reads), then run that model's declared tests."""
        if table in ("stg_ad_events", "fct_ad_events_daily", "fct_publisher_performance"):
            if table != "stg_ad_events":
                self.build_dimensions(("dim_publishers",))
            self.full_events(run)
            out = {
                "stg_ad_events": self.events,
                "fct_ad_events_daily": self.full_fact,
                "fct_publisher_performance": self.full_performance,
            }[table]()
        else:
            self.build_dimensions((table,))
            out = self.warehouse.read(table)
        if table in quality.DECLARED_TESTS:
            self.run_data_tests(run, [table])
        return out

    def run_data_tests(self, run: RunConfig, models: Iterable[str] | None = None) -> tuple[DataFrame, bool]:
        """Run the declared tests on the stored models, store the results, and flag the run.

        ``models`` limits the tests to some models (a single model's build
        checks itself).  Results are stored per run date (replaced on a
        rerun).  Returns the results and whether any test failed.
        """
        chosen = self.models()
        if models is not None:
            chosen = {m: df for m, df in chosen.items() if m in set(models)}
        results = quality.data_test_suite(chosen)
        # One row per declared test (at most twenty): small and bounded, so
        # the outcome is read once and the stored copy and the flag share it.
        outcome = results.collect()
        failed = any(r.failures > 0 for r in outcome)
        stamp = {"run_as_of": ts_ntz(run.as_of), "run_date": date_lit(run.as_of_date)}
        stored = self.spark.createDataFrame(outcome, results.schema).withColumns(stamp)
        self._store_for_run(stored, TEST_RESULTS, run)
        status = self.spark.createDataFrame(
            [("data_tests", "failed" if failed else "passed")], "job string, status string"
        ).withColumns(stamp)
        self._store_for_run(status, RUN_STATUS, run)
        return self.spark.createDataFrame(outcome, results.schema), failed

    def _store_for_run(self, df: DataFrame, table: str, run: RunConfig) -> None:
        if not self.warehouse.exists(table):
            self.warehouse.create(df, table, "run_date")
        self.warehouse.replace_date_range(df, table, "run_date", run.as_of_date, run.as_of_date)

    def publish_views(self, prefix: str = "") -> list[str]:
        """Expose every stored model as a SQL view."""
        return [
            self.warehouse.publish_view(self.warehouse.read(t), f"{prefix}{t}")
            for t in [*MODEL_TABLES, "dim_campaigns", "dim_ad_units"]
            if self.warehouse.exists(t)
        ]


# ---- whole jobs ------------------------------------------------------------------------
def table_counts(mart: Mart, tables: Iterable[str]) -> DataFrame:
    """``(table_name, rows)`` of stored tables, in one job."""
    parts = [
        mart.warehouse.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def rebuild_all_history(mart: Mart, run: RunConfig) -> DataFrame:
    """Drop and recreate every model from all raw rows, then run the data tests.

    Returns ``(table_name, rows, min_date, max_date)`` for the six models.
    """
    mart.build_dimensions()
    mart.full_events(run)
    mart.full_fact()
    mart.run_data_tests(run)
    parts = []
    for t in MODEL_TABLES:
        df = mart.warehouse.read(t)
        col = {"stg_ad_events": "event_date", "fct_ad_events_daily": "date"}.get(t)
        lo = F.min(col) if col else F.lit(None).cast("date")
        hi = F.max(col) if col else F.lit(None).cast("date")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), lo.alias("min_date"), hi.alias("max_date")).select(
                F.lit(t).alias("table_name"), "rows", "min_date", "max_date"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def daily_scheduled_run(mart: Mart, run: RunConfig, loaded_only: bool = False) -> DataFrame:
    """The scheduled daily job.

    Dimensions are rebuilt first, then staging runs incrementally, then the
    fact (after staging has finished), then the data tests; every model is
    exposed as a SQL view.  On the first run, when a table does not exist
    yet, that table gets a full refresh from ``run.start_date`` instead.
    Returns ``(table_name, rows)`` per model.
    """
    mart.build_dimensions()
    if mart.warehouse.exists(EVENTS):
        mart.incremental_events(run, loaded_only)
    else:
        mart.full_events(run, loaded_only)
    if mart.warehouse.exists(FACT):
        mart.incremental_fact(run)
    else:
        mart.full_fact()
    mart.run_data_tests(run)
    mart.publish_views()
    return table_counts(mart, MODEL_TABLES)


def daily_run_replay(
    mart: Mart,
    first_day: dt.date,
    last_day: dt.date,
    start_date: str,
    run_time: str = "18:00:00",
    lookback_days: int = 10,
) -> DataFrame:
    """Replay the daily schedule: a full refresh on ``first_day``, then one
    incremental run per day through ``last_day``, each at ``run_time`` over
    the copies loaded by then.

    The newest copies that each run sees are found for all runs in one pass;
    then every run replaces its own dates.  Finished days are recorded, so a
    stopped replay resumes at the next unfinished day and runs stay in date
    order.  Returns the stored fact.
    """
    spark = mart.spark
    wh = mart.warehouse

    def run_at(day: dt.date) -> RunConfig:
        return RunConfig(as_of=f"{day.isoformat()} {run_time}", start_date=start_date, lookback_days=lookback_days)

    def dates(day: dt.date) -> tuple[dt.date, dt.date]:
        # A newest copy dated after the run removes its event, so a full refresh looks at later dates too.
        return (dt.date.fromisoformat(start_date), dt.date.max) if day == first_day else run_at(day).window

    done = set()
    if wh.exists(REPLAY_PROGRESS):
        done = {r[0] for r in wh.read(REPLAY_PROGRESS).select("day").collect()}
    else:
        wh.create(spark.createDataFrame([], "day date"), REPLAY_PROGRESS)
    if not wh.exists("dim_publishers"):
        wh.replace_table(marts.dim_publishers(staging.stage_publishers(mart.raw.publishers)), "dim_publishers")
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    waiting = [day for day in days if day not in done]
    while waiting:
        now, waiting = waiting[: staging.MOST_RUNS], waiting[staging.MOST_RUNS :]
        runs = [(run_at(day), *dates(day)) for day in now]
        staged = stored(staging.stage_runs(mart.raw.events, runs), "replay", partition_by="event_date")
        for i, day in enumerate(now):
            rows, run = staging.staged_by(staged, i), runs[i][0]
            if day == first_day:
                wh.replace_table(rows, EVENTS, "event_date", EVENT_SORT, gathered=True)
                mart.full_fact()
            else:
                wh.replace_date_range(rows, EVENTS, "event_date", *run.window, sort_by=EVENT_SORT, gathered=True)
                mart.incremental_fact(run)
            wh.append(spark.createDataFrame([(day,)], "day date"), REPLAY_PROGRESS)
    return mart.fact()


def incremental_vs_full_drift(replay_fact: DataFrame, full_fact: DataFrame) -> DataFrame:
    """Per date, how far the incrementally maintained fact drifts from a full rebuild."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("date").agg(
            F.sum("ad_requests").cast("long").alias(f"{name}_requests"),
            F.sum("total_revenue_usd").cast("decimal(38,6)").alias(f"{name}_revenue_usd"),
        )

    zero_money = F.lit(0).cast("decimal(38,6)")
    both = side(replay_fact, "replay").join(side(full_fact, "full"), "date", "full")
    rr = F.coalesce(F.col("replay_requests"), F.lit(0).cast("long"))
    fr = F.coalesce(F.col("full_requests"), F.lit(0).cast("long"))
    rv = F.coalesce(F.col("replay_revenue_usd"), zero_money)
    fv = F.coalesce(F.col("full_revenue_usd"), zero_money)
    return both.select(
        "date",
        rr.alias("replay_requests"),
        fr.alias("full_requests"),
        (rr - fr).alias("diff_requests"),
        rv.alias("replay_revenue_usd"),
        fv.alias("full_revenue_usd"),
        (rv - fv).cast("decimal(38,6)").alias("diff_revenue_usd"),
    )


def _day_marks(df: DataFrame, day: str) -> DataFrame:
    """One row per date that tells whether its rows changed: their number and two sums of row hashes."""
    columns = sorted(df.columns)
    return df.groupBy(F.col(day).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("long_hashes"),
        F.sum(F.hash(*columns).cast("long")).alias("hashes"),
    )


def _wrong_dates(kept: DataFrame, fresh: DataFrame, day: str) -> list[dt.date]:
    """Dates whose rows differ between two tables, or that only one of them has."""
    marks = _day_marks(kept, day).unionByName(_day_marks(fresh, day))
    alike = marks.groupBy("day", "n", "long_hashes", "hashes").count()
    return sorted(r["day"] for r in alike.filter("count = 1").select("day").distinct().collect())


def repair_late_dates(mart: Mart, run: RunConfig, loaded_only: bool = False) -> DataFrame:
    """Replace just the dates on which the stored tables differ from a full refresh; returns the stored fact.

    Daily runs leave a date wrong when copies come after its last run, or when a
    correction moves an event out of the window.  Staging is computed once and
    compared with the stored rows by date; the fact is compared after that, so a
    repair that stopped between the two tables is finished by the next one.  The
    dates replaced are listed in ``repaired_dates``.
    """
    staged = stored(staging.stage_events(mart.visible(run, loaded_only), run, "full"), "repair", partition_by="event_date")
    events = _wrong_dates(mart.events(), staged, "event_date")
    mart.warehouse.replace_dates(staged, EVENTS, "event_date", events, EVENT_SORT)
    fact = stored(marts.fact_daily(staged, mart.dim_publishers()), "repair", partition_by="date")
    facts = _wrong_dates(mart.fact(), fact, "date")
    mart.warehouse.replace_dates(fact, FACT, "date", facts, FACT_SORT)
    repaired = [(EVENTS, d) for d in events] + [(FACT, d) for d in facts]
    mart.warehouse.replace_table(mart.spark.createDataFrame(repaired, "table string, day date"), REPAIRED)
    return mart.fact()
