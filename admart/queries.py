"""Ready-made queries over a folder of raw tables.

Each function takes a session and the folder holding ``ad_events``,
``publishers``, ``campaigns`` and ``ad_units`` (one Parquet dataset each)
and returns the query's DataFrame with the default run arguments:
as_of 2026-03-31 18:00:00, history from 2026-03-01, a ten-day lookback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.config import RunConfig
from admart.operators.filters import loaded_by
from admart.plans import approx, attribution, audits, changes, delivery, export, inventory, jobs, learning, marts, quality, reconciliation, reports, staging, statements, suspects
from admart.plans.models import Models
from admart.plans.staging import rebase_dates
from admart.session import new_work_dir
from admart.sources import loading
from admart.sources.raw import RawTables, source_scan
from admart.sources.schemas import FACT_COLUMNS
from admart.sources.warehouse import Warehouse

DEFAULT_RUN = RunConfig()


def _models(spark: SparkSession, location: str) -> Models:
    return Models.read(spark, location, DEFAULT_RUN)


# ---- models ----------------------------------------------------------------------------
# Each model query runs the model's build: the table is replaced in a fresh
# database under the checkpoint folder (date-partitioned where it has dates),
# its declared tests run and are stored, and the stored rows are returned.
def _build(spark: SparkSession, location: str, table: str) -> DataFrame:
    return _mart(spark, location, table.replace("_", "-")).build_model(table, DEFAULT_RUN)


def stage_events_full(spark: SparkSession, location: str) -> DataFrame:
    """Full refresh of staged events, stored partitioned by date with its declared tests."""
    return _build(spark, location, "stg_ad_events")


def stage_publishers(spark: SparkSession, location: str) -> DataFrame:
    """Newest recent version of each publisher, cleaned, stored with its declared tests."""
    return _build(spark, location, "stg_publishers")


def dim_publishers(spark: SparkSession, location: str) -> DataFrame:
    """The publisher dimension (the staged publishers' eight columns), stored and tested."""
    return _build(spark, location, "dim_publishers")


def stage_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Newest stored version of each campaign, stored with its declared tests."""
    return _build(spark, location, "stg_campaigns")


def dim_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Campaign dimension with targeting lists as arrays, stored."""
    return _build(spark, location, "dim_campaigns")


def stage_ad_units(spark: SparkSession, location: str) -> DataFrame:
    """Newest version of each ad unit, creation narrowed to a date, stored and tested."""
    return _build(spark, location, "stg_ad_units")


def dim_ad_units(spark: SparkSession, location: str) -> DataFrame:
    """Ad units with their owning publisher's name and category, stored."""
    return _build(spark, location, "dim_ad_units")


def fact_daily_full(spark: SparkSession, location: str) -> DataFrame:
    """The daily fact (full refresh), stored partitioned by date with its declared tests."""
    return _build(spark, location, "fct_ad_events_daily")


def fct_publisher_performance(spark: SparkSession, location: str) -> DataFrame:
    """The seven measures per date and publisher id, stored partitioned by date."""
    return _build(spark, location, "fct_publisher_performance")


# ---- metrics and reports ----------------------------------------------------------
def metric_totals(spark: SparkSession, location: str) -> DataFrame:
    """Every named metric over the whole daily fact, in one row."""
    return reports.metric_query(_models(spark, location).fact)


def metrics_by_grain(spark: SparkSession, location: str) -> DataFrame:
    """Named metrics by date and device for the country 'us'."""
    fact = _models(spark, location).fact
    return reports.metric_query(fact, dims=["date", "device_type"], where=F.col("country_code") == F.lit("us"))


def ctr_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    """Click-through rate per campaign and advertiser."""
    return reports.ctr_by_campaign(_models(spark, location).fact)


def viewability_by_ad_unit(spark: SparkSession, location: str) -> DataFrame:
    """Viewable impressions over impressions per ad unit."""
    return reports.viewability_by_ad_unit(_models(spark, location).fact)


def revenue_over_time_daily(spark: SparkSession, location: str) -> DataFrame:
    """Revenue by day and publisher name."""
    return reports.revenue_over_time(_models(spark, location).fact, "date")


def revenue_over_time_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Revenue by month and publisher name."""
    return reports.revenue_over_time(_models(spark, location).fact, "month")


def average_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Mean, lowest and highest daily revenue over March 2 to 31."""
    return reports.average_daily_revenue(_models(spark, location).fact, "2026-03-02", "2026-03-31")


def fill_rate_by_publisher(spark: SparkSession, location: str) -> DataFrame:
    """Fill rate per publisher name, ranked, with the gap from the overall rate."""
    return reports.fill_rate_by_publisher(_models(spark, location).fact)


def fill_rate_by_ad_format(spark: SparkSession, location: str) -> DataFrame:
    """Fill rate by publisher, ad format and placement."""
    m = _models(spark, location)
    return reports.fill_rate_by_ad_format(m.fact, m.stg_ad_units)


def top_publishers_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The ten publisher names with most revenue and their share."""
    return reports.top_publishers_by_revenue(_models(spark, location).fact, 10)


def click_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Days with more than twice the median day's clicks."""
    return reports.click_spikes(_models(spark, location).fact, 2.0)


def spike_drivers(spark: SparkSession, location: str) -> DataFrame:
    """The top three segments by clicks on each click-spike day."""
    fact = _models(spark, location).fact
    return reports.spike_drivers(fact, 2.0, 3)


def zero_click_publishers(spark: SparkSession, location: str) -> DataFrame:
    """Publishers with impressions but no clicks."""
    m = _models(spark, location)
    return reports.zero_click_publishers(m.publisher_performance, m.dim_publishers, 1)


def campaign_spend(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, clicks and share of budget per advertiser and campaign."""
    m = _models(spark, location)
    return reports.campaign_spend(m.fact, m.stg_campaigns)


def category_country_report(spark: SparkSession, location: str) -> DataFrame:
    """Metrics by the publisher's category and country."""
    m = _models(spark, location)
    return reports.category_country_report(m.stg_events, m.dim_publishers)


def drill_to_events(spark: SparkSession, location: str) -> DataFrame:
    """Staged events behind the 2026-03-15 Samsung Internet / br fact rows."""
    day = "2026-03-15"
    m = _models(spark, location).on_dates(day, day)
    pick = (
        (F.col("date") == F.lit(day).cast("date"))
        & (F.col("browser") == F.lit("Samsung Internet"))
        & (F.col("country_code") == F.lit("br"))
    )
    return reports.drill_to_events(m.stg_events, m.dim_publishers, m.fact.filter(pick), pick)


def inventory_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Raw row counts of the three dimension tables."""
    raw = _models(spark, location).raw
    return reports.inventory_snapshot(raw.publishers, raw.campaigns, raw.ad_units)


def campaign_pacing(spark: SparkSession, location: str) -> DataFrame:
    """Share of budget spent against share of flight elapsed, per campaign."""
    m = _models(spark, location)
    return reports.campaign_pacing(m.stg_campaigns, m.stg_events, "2026-03-31")


def publisher_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Delivery metrics and audit counts per publisher."""
    m = _models(spark, location).materialised()
    ev = m.stg_events
    return reports.publisher_scorecard(
        ev,
        m.dim_publishers,
        audits.audit_domain_mismatch(ev, m.dim_publishers),
        audits.audit_ad_unit_owner(ev, m.stg_ad_units),
        audits.audit_orphan_campaigns(ev, m.stg_campaigns),
    )


def publisher_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Every publisher version with its validity interval."""
    return reports.publisher_version_history(_models(spark, location).raw.publishers)


def sample_events_by_hash(spark: SparkSession, location: str) -> DataFrame:
    """A repeatable 2,000-event sample chosen by hashing event ids with a seed."""
    return reports.sample_events_by_hash(_models(spark, location).stg_events, "42", 2000)


# ---- audits -------------------------------------------------------------------------
def audit_redeliveries(spark: SparkSession, location: str) -> DataFrame:
    """Event ids loaded more than once and the revenue their copies overstate."""
    return audits.audit_redeliveries(_models(spark, location).raw.events)


def audit_case_variants(spark: SparkSession, location: str) -> DataFrame:
    """Raw values that differ only in letter case."""
    return audits.audit_case_variants(_models(spark, location).raw.events)


def audit_future_events(spark: SparkSession, location: str) -> DataFrame:
    """Raw copies dated after the run time."""
    return audits.audit_future_events(_models(spark, location).raw.events, DEFAULT_RUN.as_of)


def audit_negative_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Publishers with negative-revenue events: gross, negative and net."""
    return audits.audit_negative_revenue(_models(spark, location).stg_events)


def audit_orphan_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Events naming a campaign the campaign table does not know."""
    m = _models(spark, location)
    return audits.audit_orphan_campaigns(m.stg_events, m.stg_campaigns)


def audit_traffic_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Segments whose events on a day exceed five times their median day."""
    return audits.audit_traffic_bursts(_models(spark, location).stg_events, 5.0, 20)


def audit_hourly_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Segments whose events in an hour exceed five times their median hour."""
    return audits.audit_hourly_bursts(_models(spark, location).stg_events, 5.0, 20)


def audit_ad_unit_owner(spark: SparkSession, location: str) -> DataFrame:
    """Events on an ad unit owned by another publisher."""
    m = _models(spark, location)
    return audits.audit_ad_unit_owner(m.stg_events, m.stg_ad_units)


def audit_domain_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Events whose site is not the publisher's primary domain."""
    m = _models(spark, location)
    return audits.audit_domain_mismatch(m.stg_events, m.dim_publishers)


def audit_advertiser_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Events whose advertiser does not own the campaign."""
    m = _models(spark, location)
    return audits.audit_advertiser_mismatch(m.stg_events, m.stg_campaigns)


def audit_out_of_flight(spark: SparkSession, location: str) -> DataFrame:
    """Events dated outside their campaign's flight."""
    m = _models(spark, location)
    return audits.audit_out_of_flight(m.stg_events, m.stg_campaigns)


def audit_off_target(spark: SparkSession, location: str) -> DataFrame:
    """Events outside the campaign's device or country targeting."""
    m = _models(spark, location)
    return audits.audit_off_target(m.stg_events, m.dim_campaigns)


def audit_inactive_units(spark: SparkSession, location: str) -> DataFrame:
    """Traffic on ad units whose newest version is inactive."""
    m = _models(spark, location)
    return audits.audit_inactive_units(m.stg_events, m.stg_ad_units)


def audit_fact_key_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Fact keys held by more than one fact row."""
    return audits.audit_fact_key_collisions(_models(spark, location).fact)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """How late copies load per event date, and how many miss the lookback."""
    return audits.late_arrival_profile(_models(spark, location).raw.events, DEFAULT_RUN.lookback_days)


# ---- data checks -------------------------------------------------------------------
def check_not_null_raw(spark: SparkSession, location: str) -> DataFrame:
    """NULL count of every raw event column."""
    return quality.check_not_null_raw(_models(spark, location).raw.events)


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Staged flag values outside 0 and 1."""
    m = _models(spark, location)
    return quality.check_accepted_flags(m.stg_events, m.stg_ad_units)


def check_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Staged publisher ids missing from the publisher dimension."""
    m = _models(spark, location)
    return quality.check_publisher_relationships(m.stg_events, m.dim_publishers)


def check_revenue_rules(spark: SparkSession, location: str) -> DataFrame:
    """Staged events with negative revenue or revenue while unfilled."""
    return quality.check_revenue_rules(_models(spark, location).stg_events)


def data_quality_summary(spark: SparkSession, location: str) -> DataFrame:
    """Number of findings of every audit, in one table."""
    return quality.data_quality_summary(_models(spark, location).materialised(), DEFAULT_RUN.as_of)


# ---- delivery and reconciliation ----------------------------------------------------------
def hourly_fill_rate_drops(spark: SparkSession, location: str) -> DataFrame:
    """Fill rate per publisher and hour against the same hour of the seven dates before."""
    return delivery.hourly_fill_rate_drops(_models(spark, location).stg_events)


def ad_unit_lifecycle(spark: SparkSession, location: str) -> DataFrame:
    """Per ad unit, its creation, switch-off and traffic, and the events outside its active life."""
    m = _models(spark, location)
    return delivery.ad_unit_lifecycle(m.stg_events, m.raw.ad_units)


def campaign_reach_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Distinct viewers per campaign and how often each saw it."""
    return delivery.campaign_reach_frequency(_models(spark, location).stg_events, source_scan(spark, "event_viewers", location))


def campaign_audience_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of an advertiser's campaigns that reached the same viewers."""
    m = _models(spark, location)
    return attribution.campaign_audience_overlap(m.stg_events, source_scan(spark, "event_viewers", location), m.stg_campaigns)


def click_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Clicks credited to earlier impressions of the campaign, which weigh half as much for every week of age."""
    return attribution.click_attribution(_models(spark, location).stg_events, source_scan(spark, "event_viewers", location), DEFAULT_RUN.start_date, 7)


def campaign_available_supply(spark: SparkSession, location: str) -> DataFrame:
    """Events that fit each campaign's flight and targeting, and how many of them stayed unfilled."""
    m = _models(spark, location)
    return delivery.campaign_available_supply(m.stg_events, m.dim_campaigns)


def suspect_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Devices, browsers, countries and sites in which each kind of suspect traffic concentrates."""
    return suspects.suspect_combinations(_models(spark, location))


def revenue_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    """What changed each publisher's revenue in three weeks of March: traffic, fill rate or price."""
    return changes.revenue_change_drivers(_models(spark, location).stg_events, ["2026-03-09", "2026-03-16", "2026-03-23"])


def traffic_level_shifts(spark: SparkSession, location: str) -> DataFrame:
    """The date on which each publisher's daily traffic moved to another level in March."""
    return changes.traffic_level_shifts(_models(spark, location).stg_events, "2026-03-01", "2026-03-30")


def reconcile_raw_to_fact(spark: SparkSession, location: str) -> DataFrame:
    """What became of every raw event copy, per date, next to the daily fact."""
    m = _models(spark, location)
    return reconciliation.reconcile_raw_to_fact(m.raw.events, m.fact, m.run)


def revenue_maturity(spark: SparkSession, location: str) -> DataFrame:
    """How much of each date's final revenue was known after 0 to 30 days."""
    return reconciliation.revenue_maturity(RawTables.read(spark, location).events)


def isolate_suspect_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Suspect events with their reasons, stored apart from the trusted daily fact."""
    return suspects.isolate_suspect_traffic(Warehouse(spark, new_work_dir(spark, "suspects")), _models(spark, location))


# ---- jobs that store tables ------------------------------------------------------------
# Each call works in a fresh database under the session's checkpoint folder and
# returns rows read back from the stored tables.


def _mart(spark: SparkSession, location: str, label: str) -> jobs.Mart:
    return jobs.Mart(Warehouse(spark, new_work_dir(spark, label)), RawTables.read(spark, location))


def _incremental_pair(spark: SparkSession, location: str, label: str, dimensions=("dim_publishers",)) -> jobs.Mart:
    """Run 1: full build as of 2026-03-25 18:00; run 2: incremental as of 2026-03-31 18:00."""
    mart = _mart(spark, location, label)
    mart.build_dimensions(dimensions)
    mart.full_events(DEFAULT_RUN.at("2026-03-25 18:00:00"), loaded_only=True)
    mart.full_fact()
    run2 = DEFAULT_RUN.at("2026-03-31 18:00:00")
    mart.incremental_events(run2, loaded_only=True)
    mart.incremental_fact(run2)
    return mart


def stage_events_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Full staging as of March 25, then an incremental run as of March 31."""
    mart = _mart(spark, location, "stage-incremental")
    mart.full_events(DEFAULT_RUN.at("2026-03-25 18:00:00"), loaded_only=True)
    return mart.incremental_events(DEFAULT_RUN.at("2026-03-31 18:00:00"), loaded_only=True)


def fact_daily_incremental(spark: SparkSession, location: str) -> DataFrame:
    """The fact after a full build as of March 25 and an incremental run as of March 31."""
    return _incremental_pair(spark, location, "fact-incremental").fact()


def backfill_date_range(spark: SparkSession, location: str) -> DataFrame:
    """Staged events as of March 20 with March 5 to 12 backfilled as of March 31."""
    mart = _mart(spark, location, "backfill")
    mart.full_events(DEFAULT_RUN.at("2026-03-20 18:00:00"), loaded_only=True)
    return mart.backfill_events(DEFAULT_RUN.at("2026-03-31 18:00:00"), "2026-03-05", "2026-03-12", loaded_only=True)


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate keys in the models left by the incremental runs."""
    mart = _incremental_pair(
        spark, location, "unique-keys", ("stg_publishers", "dim_publishers", "stg_campaigns", "stg_ad_units")
    )
    wh = mart.warehouse
    return quality.duplicate_keys(
        {
            "stg_ad_events": (wh.read("stg_ad_events"), "event_id"),
            "fct_ad_events_daily": (wh.read("fct_ad_events_daily"), "unique_key"),
            "stg_publishers": (wh.read("stg_publishers"), "publisher_id"),
            "dim_publishers": (wh.read("dim_publishers"), "publisher_id"),
            "stg_campaigns": (wh.read("stg_campaigns"), "campaign_id"),
            "stg_ad_units": (wh.read("stg_ad_units"), "ad_unit_id"),
        }
    )


def data_test_suite(spark: SparkSession, location: str) -> DataFrame:
    """The twenty declared tests on a full build, stored and flagged."""
    mart = _mart(spark, location, "data-tests")
    mart.build_dimensions(("stg_publishers", "dim_publishers", "stg_campaigns", "stg_ad_units"))
    mart.full_events(DEFAULT_RUN)
    mart.full_fact()
    results, _failed = mart.run_data_tests(DEFAULT_RUN)
    return results


def rebuild_all_history(spark: SparkSession, location: str) -> DataFrame:
    """Drop and rebuild every model, then run the data tests; row counts and date ranges."""
    return jobs.rebuild_all_history(_mart(spark, location, "rebuild"), DEFAULT_RUN)


def daily_scheduled_run(spark: SparkSession, location: str) -> DataFrame:
    """The daily job as of March 31 on tables built as of March 25; row counts."""
    mart = _mart(spark, location, "daily")
    mart.build_dimensions()
    mart.full_events(DEFAULT_RUN.at("2026-03-25 18:00:00"), loaded_only=True)
    mart.full_fact()
    return jobs.daily_scheduled_run(mart, DEFAULT_RUN.at("2026-03-31 18:00:00"), loaded_only=True)


def _replay(spark: SparkSession, location: str) -> jobs.Mart:
    mart = _mart(spark, location, "replay")
    jobs.daily_run_replay(mart, dt.date(2026, 3, 10), dt.date(2026, 3, 31), "2026-03-01")
    return mart


def daily_run_replay(spark: SparkSession, location: str) -> DataFrame:
    """The fact after replaying the daily schedule from March 10 to 31."""
    return _replay(spark, location).fact()


def incremental_vs_full_drift(spark: SparkSession, location: str) -> DataFrame:
    """Per date, the replayed fact against a full rebuild on the same loads."""
    replay = _replay(spark, location)
    run = DEFAULT_RUN
    full_events = staging.stage_events(loaded_by(replay.raw.events, run.as_of), run, "full")
    dim = marts.dim_publishers(staging.stage_publishers(replay.raw.publishers))
    return jobs.incremental_vs_full_drift(replay.fact(), marts.fact_daily(full_events, dim))


def repair_late_dates(spark: SparkSession, location: str) -> DataFrame:
    """The replayed fact after only its wrong dates were rebuilt."""
    return jobs.repair_late_dates(_replay(spark, location), DEFAULT_RUN, loaded_only=True)


def publisher_statements(spark: SparkSession, location: str) -> DataFrame:
    """The revenue statements of February, March and April 2026, per publisher and month of earning."""
    mart = _mart(spark, location, "statements")
    return statements.close_months(mart.warehouse, mart.raw.events, [dt.date(2026, month, 1) for month in (2, 3, 4)])


def quarantine_invalid_events(spark: SparkSession, location: str) -> DataFrame:
    """Raw copies that break the raw contract, with their reasons."""
    mart = _mart(spark, location, "quarantine")
    return loading.quarantine(mart.warehouse, mart.raw.events, location)


def export_fact_csv(spark: SparkSession, location: str) -> DataFrame:
    """The fact exported as CSV and read back as text, row count checked."""
    mart = _mart(spark, location, "export")
    fact = mart.build_model("fct_ad_events_daily", DEFAULT_RUN).select(*FACT_COLUMNS)
    return export.export_and_verify(fact, mart.warehouse.location + "/fct_ad_events_daily_csv")


def rebase_campaign_flights(spark: SparkSession, location: str) -> DataFrame:
    """Raw campaigns with flights shifted from March 31 to April 30."""
    raw = _models(spark, location).raw.campaigns
    return rebase_dates(raw, ["campaign_start_date", "campaign_end_date"], "2026-03-31", "2026-04-30")


def linked_inventory_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of publishers linked by repeatedly shared sites or ad units."""
    m = _models(spark, location)
    ev = m.stg_events
    links = inventory.inventory_links(
        audits.audit_ad_unit_owner(ev, m.stg_ad_units),
        audits.audit_domain_mismatch(ev, m.dim_publishers),
        m.dim_publishers,
    )
    return inventory.linked_inventory_groups(links, 3)


def approx_distinct_events_by_publisher_day(spark: SparkSession, location: str) -> DataFrame:
    """Sketch estimate of distinct events per publisher and day."""
    return approx.approx_distinct_events_by_publisher_day(_models(spark, location).raw.events)


def approx_revenue_quantiles_by_format(spark: SparkSession, location: str) -> DataFrame:
    """Approximate revenue quantiles of filled events per ad format."""
    m = _models(spark, location)
    return approx.approx_revenue_quantiles_by_format(m.stg_events, m.stg_ad_units)


def approx_top_sites(spark: SparkSession, location: str) -> DataFrame:
    """The twenty heaviest sites by staged events."""
    return approx.approx_top_sites(_models(spark, location).stg_events, 20)


def click_anomaly_model(spark: SparkSession, location: str) -> DataFrame:
    """Robust z-scores of each publisher's daily clicks."""
    m = _models(spark, location)
    return learning.click_anomaly_model(m.publisher_performance, m.dim_publishers)


def daily_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Next seven days of revenue per publisher name."""
    return learning.daily_revenue_forecast(_models(spark, location).fact)


def publisher_traffic_clusters(spark: SparkSession, location: str) -> DataFrame:
    """K-means clusters of publishers by traffic mix, with unusual members flagged."""
    m = _models(spark, location)
    return learning.publisher_traffic_clusters(m.stg_events, m.dim_publishers)


def yield_vs_floor(spark: SparkSession, location: str) -> DataFrame:
    """Filled events priced below their bid floor, per publisher and ad format."""
    m = _models(spark, location)
    return reports.yield_vs_floor(m.stg_events, m.dim_publishers, m.stg_ad_units)


def revenue_by_historical_name(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per date under the publisher name in force at event time."""
    m = _models(spark, location)
    return reports.revenue_by_historical_name(m.stg_events, reports.publisher_version_history(m.raw.publishers))


def campaign_delivery_by_target(spark: SparkSession, location: str) -> DataFrame:
    """On- and off-target delivery per campaign."""
    m = _models(spark, location)
    return audits.campaign_delivery_by_target(m.stg_events, m.dim_campaigns)


def fact_daily_as_of_names(spark: SparkSession, location: str) -> DataFrame:
    """The daily fact under publisher names in force at event time."""
    m = _models(spark, location)
    return marts.fact_daily_as_of_names(m.stg_events, reports.publisher_version_history(m.raw.publishers))
