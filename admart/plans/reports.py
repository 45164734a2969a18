"""Reports and metric queries over the daily fact and staged events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.config import date_lit
from admart.functions.cleaning import UNKNOWN, clean_publisher_columns, fill_unknown
from admart.functions.metrics import METRICS, event_measures, exact_sum, metric, ratio
from admart.operators.dedup import latest_by_key
from admart.operators.joins import attach_row, lookup_join
from admart.operators.ranking import distributed_rank, top_k_per_group
from admart.operators.union import union_segments
from admart.plans.marts import with_publisher_names
from admart.sources.schemas import FACT_DIMENSIONS

ALL_METRICS = list(METRICS)


def metric_query(
    fact: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    dims: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Named metrics at the grain of ``dims``, after an optional filter.

    With no dims the result is one row, also on empty input (sums 0, ratios NULL).
    """
    rows = fact.filter(where) if where is not None else fact
    cols = [metric(m) for m in metrics]
    return rows.groupBy(*dims).agg(*cols) if dims else rows.agg(*cols)


def revenue_over_time(fact: DataFrame, grain: str = "date") -> DataFrame:
    """Revenue by ``date`` or ``month`` and publisher name."""
    if grain not in ("date", "month"):
        raise ValueError("grain must be 'date' or 'month'")
    return fact.groupBy(grain, "publisher_name").agg(exact_sum("total_revenue_usd").alias("total_revenue_usd"))


def average_daily_revenue(fact: DataFrame, lo: str, hi: str) -> DataFrame:
    """Mean, lowest and highest daily revenue over the dates in ``[lo, hi]`` that have rows."""
    daily = (
        fact.filter(F.col("date").between(date_lit(lo), date_lit(hi)))
        .groupBy("date")
        .agg(F.sum("total_revenue_usd").cast("decimal(38,6)").alias("rev"))
    )
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("rev").cast("double")).alias("mean_daily_revenue"),
        F.min("rev").cast("decimal(38,6)").alias("min_daily_revenue"),
        F.max("rev").cast("decimal(38,6)").alias("max_daily_revenue"),
        F.sum("rev").cast("decimal(38,6)").alias("total_revenue_usd"),
    )


def fill_rate_by_publisher(fact: DataFrame) -> DataFrame:
    """Fill rate per publisher name, ranked, with the gap from the overall rate.

    The fact is aggregated once per name.  The overall rate is a one-row
    aggregate of that (broadcast, a single row), and the rank is a
    distributed rank, so no step gathers every publisher into one task.
    """
    per = fact.groupBy("publisher_name").agg(
        F.sum("ad_requests").cast("long").alias("ad_requests"),
        F.sum("total_filled_impressions").cast("long").alias("filled_impressions"),
    )
    overall = per.agg(ratio(F.sum("filled_impressions"), F.sum("ad_requests")).alias("overall_fill_rate"))
    rate = per.withColumn("fill_rate", ratio(F.col("filled_impressions"), F.col("ad_requests")))
    ranked = distributed_rank(rate, "fill_rate", "fill_rank")
    return attach_row(ranked, overall).select(
        "publisher_name",
        "ad_requests",
        "filled_impressions",
        "fill_rate",
        "overall_fill_rate",
        (F.col("fill_rate") - F.col("overall_fill_rate")).alias("gap"),
        "fill_rank",
    )


def fill_rate_by_ad_format(fact: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Fill rate by publisher name, ad format and placement of the fact's ad unit."""
    units = stg_units.select("ad_unit_id", "ad_format", "placement_type")
    joined = lookup_join(fact, units, "ad_unit_id", "left")
    return joined.groupBy("publisher_name", "ad_format", "placement_type").agg(
        F.sum("ad_requests").cast("long").alias("ad_requests"),
        F.sum("total_filled_impressions").cast("long").alias("filled_impressions"),
        ratio(F.sum("total_filled_impressions"), F.sum("ad_requests")).alias("fill_rate"),
    )


def top_publishers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` publisher names with most revenue, ties by name; share of all revenue.

    One aggregate per name; the grand total is a one-row aggregate of it,
    and the cut is a distributed top-k (each task keeps its own ``k``) before
    the ``k`` survivors are numbered.
    """
    per = fact.groupBy("publisher_name").agg(exact_sum("total_revenue_usd").alias("total_revenue_usd"))
    total = per.agg(F.sum("total_revenue_usd").alias("_all"))
    order = [F.col("total_revenue_usd").desc_nulls_last(), F.col("publisher_name").asc()]
    cut = per.orderBy(*order).limit(k)
    top = attach_row(cut.withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("int")), total)
    return top.select(
        "revenue_rank",
        "publisher_name",
        "total_revenue_usd",
        ratio(F.col("total_revenue_usd"), F.nullif(F.col("_all"), F.lit(0))).alias("revenue_share"),
    )


def segment_clicks(fact: DataFrame) -> DataFrame:
    """Clicks per date and (publisher, browser, country) segment, with the date's total and the median day."""
    seg = fact.groupBy("date", "publisher_name", "browser", "country_code").agg(
        F.sum("clicks").cast("long").alias("clicks")
    )
    days = seg.groupBy("date").agg(F.sum("clicks").alias("day_clicks"))
    return seg.join(days, "date")


def daily_clicks(fact: DataFrame) -> DataFrame:
    """Clicks per date."""
    return fact.groupBy("date").agg(F.sum("clicks").cast("long").alias("clicks"))


def _spikes(daily: DataFrame, factor: float) -> DataFrame:
    med = F.percentile(F.col("clicks"), F.lit(0.5)).over(Window.partitionBy()).cast("double")
    return (
        daily.withColumn("median_clicks", med)
        .filter(F.col("clicks") > F.lit(factor) * F.col("median_clicks"))
        .select(
            "date",
            "clicks",
            "median_clicks",
            F.try_divide(F.col("clicks").cast("double"), F.nullif(F.col("median_clicks"), F.lit(0.0))).alias("ratio"),
        )
    )


def click_spikes(fact: DataFrame, factor: float = 2.0) -> DataFrame:
    """Days whose clicks exceed ``factor`` times the median day.

    The median is exact over the daily totals (an unpartitioned window over
    one row per date, a bounded input however large the fact grows).
    """
    return _spikes(daily_clicks(fact), factor)


def spike_drivers(fact: DataFrame, factor: float = 2.0, k: int = 3) -> DataFrame:
    """Top ``k`` (publisher, browser, country) segments by clicks on each spike day.

    One segment aggregate of the fact feeds everything: the daily totals and
    the spike test are derived from it, and the top-k per day is planned
    with a partial ``WindowGroupLimit``.
    """
    seg = segment_clicks(fact)
    daily = seg.groupBy("date").agg(F.first("day_clicks").alias("clicks"))
    days = _spikes(daily, factor).select("date")
    on_days = seg.join(F.broadcast(days), "date", "left_semi")
    top = top_k_per_group(
        on_days,
        ["date"],
        [F.col("clicks").desc_nulls_last(), F.col("publisher_name").asc(), F.col("browser").asc(), F.col("country_code").asc()],
        k,
        "driver_rank",
    )
    return top.select(
        "date",
        "driver_rank",
        "publisher_name",
        "browser",
        "country_code",
        "clicks",
        ratio(F.col("clicks"), F.col("day_clicks")).alias("share"),
    )


def zero_click_publishers(perf: DataFrame, dim_pubs: DataFrame, min_impressions: int = 1) -> DataFrame:
    """Publisher ids with impressions but no clicks over all dates."""
    per = perf.groupBy("publisher_id").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("ad_requests").cast("long").alias("ad_requests"),
    )
    hits = per.filter((F.col("impressions") >= min_impressions) & (F.col("clicks") == 0))
    names = dim_pubs.select("publisher_id", "publisher_name")
    return lookup_join(hits, names, "publisher_id", "left").select(
        "publisher_id", "publisher_name", "impressions", "ad_requests"
    )


def campaign_spend(fact: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Revenue, clicks and share of budget per (advertiser, campaign) of the fact."""
    per = (
        fact.filter(F.col("campaign_id").isNotNull())
        .groupBy("advertiser_id", "campaign_id")
        .agg(
            exact_sum("total_revenue_usd").alias("total_revenue_usd"),
            F.sum("clicks").cast("long").alias("clicks"),
            F.sum("impressions").cast("long").alias("impressions"),
        )
    )
    camp = stg_campaigns.select("campaign_id", "campaign_name", "campaign_budget_usd")
    return lookup_join(per, camp, "campaign_id", "left").select(
        "advertiser_id",
        "campaign_id",
        "campaign_name",
        "total_revenue_usd",
        "clicks",
        "impressions",
        "campaign_budget_usd",
        ratio(F.col("total_revenue_usd"), F.nullif(F.col("campaign_budget_usd"), F.lit(0))).alias("budget_share"),
    )


def category_country_report(events: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """Metrics by the publisher's category and the publisher's own country."""
    meta = dim_pubs.select(
        "publisher_id", "publisher_category", F.col("country_code").alias("publisher_country")
    )
    joined = lookup_join(events.drop("country_code"), meta, "publisher_id", "left")
    m = event_measures()
    agg = joined.groupBy("publisher_category", "publisher_country").agg(
        m[0], m[1].alias("filled_impressions"), m[2], m[4], m[5]
    )
    return agg.select(
        "publisher_category",
        "publisher_country",
        "ad_requests",
        "filled_impressions",
        "impressions",
        "clicks",
        "total_revenue_usd",
        ratio(F.col("filled_impressions"), F.col("ad_requests")).alias("fill_rate"),
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


def ctr_by_campaign(fact: DataFrame) -> DataFrame:
    """Click-through rate per (campaign, advertiser) pair of the fact."""
    return (
        fact.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "advertiser_id")
        .agg(
            F.sum("impressions").cast("long").alias("impressions"),
            F.sum("clicks").cast("long").alias("clicks"),
            ratio(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        )
    )


def viewability_by_ad_unit(fact: DataFrame) -> DataFrame:
    """Viewable impressions over impressions per ad unit (can exceed 1: the types are disjoint)."""
    return fact.groupBy("ad_unit_id").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("viewable_impressions").cast("long").alias("viewable_impressions"),
        ratio(F.sum("viewable_impressions"), F.sum("impressions")).alias("viewability_rate"),
    )


def inventory_snapshot(publishers: DataFrame, campaigns: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Raw row counts of the dimension tables, every version included, as doubles."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("double").alias("count_value")).select(
            F.lit(name).alias("entity"), "count_value"
        )
        for name, df in (("publishers", publishers), ("campaigns", campaigns), ("ad_units", ad_units))
    ]
    return chart_series(union_segments(*parts), "entity", "count_value", "sum")


def chart_series(df: DataFrame, x: str, y: str, agg: str = "sum", group_by: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate a result by category (and optional series) as a chart does."""
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}[agg]
    return df.groupBy(x, *group_by).agg(fn(y).alias(y))


def campaign_pacing(stg_campaigns: DataFrame, events: DataFrame, as_of_date: str) -> DataFrame:
    """Share of budget spent against share of flight elapsed, per campaign."""
    spend = events.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.sum("revenue_usd").alias("_spend")
    )
    start, end = F.col("campaign_start_date"), F.col("campaign_end_date")
    asof = date_lit(as_of_date)
    flight = F.greatest(F.datediff(end, start) + 1, F.lit(0))
    elapsed = F.least(F.greatest(F.datediff(F.least(end, asof), start) + 1, F.lit(0)), flight)
    joined = stg_campaigns.join(spend, "campaign_id", "left")
    out = joined.select(
        "campaign_id",
        "advertiser_id",
        "campaign_status",
        flight.cast("int").alias("flight_days"),
        elapsed.cast("int").alias("elapsed_days"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(38,6)").alias("spend"),
        "campaign_budget_usd",
    )
    return out.withColumns(
        {
            "spend_share": ratio(F.col("spend"), F.nullif(F.col("campaign_budget_usd"), F.lit(0))),
            "expected_share": ratio(F.col("elapsed_days"), F.nullif(F.col("flight_days"), F.lit(0))),
        }
    ).withColumn("pace_ratio", F.try_divide(F.col("spend_share"), F.nullif(F.col("expected_share"), F.lit(0.0))))


def drill_to_events(
    events: DataFrame, dim_pubs: DataFrame, fact_rows: DataFrame, where: Column | None = None
) -> DataFrame:
    """The staged events behind chosen fact rows (NULL-safe match on the whole grain).

    Each event's grain is formed exactly as the fact forms it (publisher name
    lookup with ``unknown``, NULL dimensions as ``unknown``) in side columns,
    so the output keeps the staged values.  ``where``, the predicate that
    chose the fact rows (over fact columns), is applied to the events' grain
    too, so only candidate events reach the join instead of the whole table.
    """
    named = with_publisher_names(events, dim_pubs)
    grain = {"date": F.col("event_date"), "month": F.col("event_month"), **fill_unknown()}
    graded = named.withColumns({f"_g_{c}": grain.get(c, F.col(c)) for c in FACT_DIMENSIONS})
    if where is not None:
        as_fact = graded.select(
            *[F.col(f"_g_{c}").alias(c) for c in FACT_DIMENSIONS], F.struct(*graded.columns).alias("_row")
        )
        graded = as_fact.filter(where).select("_row.*")
    chosen = fact_rows.select(*[F.col(c).alias(f"_f_{c}") for c in FACT_DIMENSIONS], F.col("unique_key"))
    cond = None
    for c in FACT_DIMENSIONS:
        term = F.col(f"_g_{c}").eqNullSafe(F.col(f"_f_{c}"))
        cond = term if cond is None else cond & term
    return graded.join(chosen, cond, "inner").select(*events.columns, "unique_key")


def publisher_version_history(raw_publishers: DataFrame) -> DataFrame:
    """Every publisher version with the interval it was in force.

    One version per (publisher, updated_at): exact repeats count once and a
    tie keeps the greatest row.  ``valid_to`` is the next version's start.
    """
    versions = latest_by_key(raw_publishers, ["publisher_id", "updated_at"], []).select(*clean_publisher_columns())
    w = Window.partitionBy("publisher_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "publisher_id",
        "publisher_name",
        "publisher_category",
        "primary_domain",
        "country_code",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def sample_events_by_hash(events: DataFrame, seed: str = "42", n: int = 2000) -> DataFrame:
    """A repeatable sample: the ``n`` events with the smallest MD5 of seed + event_id.

    ``orderBy().limit()`` plans as a distributed top-n (each task keeps its
    own n smallest), so the whole table is never sorted.
    """
    h = F.md5(F.concat(F.lit(seed), F.col("event_id")))
    top = events.withColumn("_h", h).orderBy(F.col("_h").asc(), F.col("event_id").asc()).limit(n)
    w = Window.orderBy(F.col("_h").asc(), F.col("event_id").asc())
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).drop("_h")


def publisher_scorecard(
    events: DataFrame,
    dim_pubs: DataFrame,
    domain_mismatch: DataFrame,
    wrong_unit: DataFrame,
    orphan_campaigns: DataFrame,
) -> DataFrame:
    """Delivery metrics and audit counts per publisher id (dimension or traffic)."""
    et = F.col("event_type")
    delivery = events.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("ad_requests"),
        F.sum("is_filled").alias("_filled"),
        F.count_if(et == F.lit("click")).alias("_clicks"),
        F.count_if(et == F.lit("impression")).alias("_impr"),
        exact_sum("revenue_usd").alias("_rev"),
        F.count_if(F.col("revenue_usd") < 0).alias("negative_revenue_events"),
    )

    def per_publisher(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("publisher_id").agg(F.count(F.lit(1)).alias(name))

    ids = dim_pubs.select("publisher_id", "publisher_name").join(delivery, "publisher_id", "full")
    for df, name in (
        (domain_mismatch, "domain_mismatch_events"),
        (wrong_unit, "wrong_unit_events"),
        (orphan_campaigns, "orphan_campaign_events"),
    ):
        ids = ids.join(per_publisher(df, name), "publisher_id", "left")
    zero = F.lit(0).cast("long")
    return ids.select(
        "publisher_id",
        "publisher_name",
        F.coalesce(F.col("ad_requests"), zero).alias("ad_requests"),
        ratio(F.col("_filled"), F.nullif(F.col("ad_requests"), F.lit(0))).alias("fill_rate"),
        ratio(F.col("_clicks"), F.nullif(F.col("_impr"), F.lit(0))).alias("ctr"),
        F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,6)")).alias("total_revenue_usd"),
        F.coalesce(F.col("negative_revenue_events"), zero).alias("negative_revenue_events"),
        F.coalesce(F.col("domain_mismatch_events"), zero).alias("domain_mismatch_events"),
        F.coalesce(F.col("wrong_unit_events"), zero).alias("wrong_unit_events"),
        F.coalesce(F.col("orphan_campaign_events"), zero).alias("orphan_campaign_events"),
    )


def yield_vs_floor(events: DataFrame, dim_pubs: DataFrame, stg_units: DataFrame) -> DataFrame:
    """Floor enforcement per publisher and ad format: filled events priced below their bid floor.

    One pass over the staged events with two size-checked lookups; the groups
    are (publisher, format), so a hot publisher is combined map-side.
    """
    names = dim_pubs.select("publisher_id", "publisher_name")
    units = stg_units.select("ad_unit_id", "ad_format")
    filled = events.filter(F.col("is_filled") == 1)
    joined = lookup_join(lookup_join(filled, names, "publisher_id", "left"), units, "ad_unit_id", "left")
    below = F.col("revenue_usd") < F.col("bid_floor_usd")
    per = joined.groupBy(F.coalesce(F.col("publisher_name"), F.lit(UNKNOWN)).alias("publisher_name"), "ad_format").agg(
        F.count(F.lit(1)).alias("filled_events"),
        F.count_if(below).alias("below_floor_events"),
        exact_sum("revenue_usd").alias("revenue_usd"),
        F.coalesce(F.sum(F.when(below, F.col("revenue_usd"))), F.lit(0)).cast("decimal(38,6)").alias("below_floor_revenue_usd"),
        F.coalesce(F.sum(F.when(below, F.col("bid_floor_usd") - F.col("revenue_usd"))), F.lit(0))
        .cast("decimal(38,6)")
        .alias("shortfall_usd"),
    )
    return per.withColumn("below_floor_share", ratio(F.col("below_floor_events"), F.col("filled_events")))


def revenue_by_historical_name(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue per date and the publisher name in force when each event happened.

    An as-of join: each event takes the publisher version whose interval
    ``[valid_from, valid_to)`` holds its timestamp.  The join is an equi-join
    on publisher id with a range condition, and a publisher has only a
    handful of versions, so every event meets a bounded number of partners.
    Events before a publisher's first version, or of unknown publishers, get
    ``unknown``.
    """
    v = versions.select(
        F.col("publisher_id").alias("_pid"), F.col("publisher_name").alias("_name"), "valid_from", "valid_to"
    )
    ts = F.col("event_timestamp")
    cond = (
        (F.col("publisher_id") == F.col("_pid"))
        & (ts >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    )
    joined = lookup_join(events, v, cond, "left")
    return joined.groupBy(
        F.col("event_date").alias("date"), F.coalesce(F.col("_name"), F.lit(UNKNOWN)).alias("publisher_name")
    ).agg(F.count(F.lit(1)).alias("ad_requests"), exact_sum("revenue_usd").alias("total_revenue_usd"))
