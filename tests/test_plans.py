"""Plan shape: filters reach the scan, dimensions are broadcast, no Python runs per row."""

import os

from admart import queries as Q
from admart.plans.models import Models


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_is_pushed_into_the_scan(spark, data_root):
    df = Models.read(spark, os.path.join(data_root, "sf0.001")).stg_events
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan


def test_fact_broadcasts_the_publisher_dimension_and_prunes_columns(spark, data_root):
    df = Models.read(spark, os.path.join(data_root, "sf0.001")).fact
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<publisher_id:bigint,publisher_name:string,publisher_category:string" in plan


def test_no_query_evaluates_python_per_row(spark, data_root):
    loc = os.path.join(data_root, "sf0.001")
    for name in ["metric_totals", "audit_off_target", "audit_traffic_bursts", "publisher_scorecard", "drill_to_events"]:
        plan = plan_of(getattr(Q, name)(spark, loc))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_model_build_stores_a_date_partitioned_table_and_its_checks(spark, data_root):
    from admart.plans import jobs

    mart = Q._mart(spark, os.path.join(data_root, "sf0.001"), "test-build")
    mart.build_model("fct_ad_events_daily", Q.DEFAULT_RUN)
    assert mart.warehouse.partitions("fct_ad_events_daily")[0].startswith("date=")
    checks = {(r.column_name, r.check) for r in mart.warehouse.read(jobs.TEST_RESULTS).collect()}
    assert checks == {("unique_key", "unique"), ("unique_key", "not_null"), ("date", "not_null")}


def test_fact_shuffles_events_once_to_deduplicate_and_once_to_aggregate(spark, data_root):
    df = Models.read(spark, os.path.join(data_root, "sf0.001")).fact
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Three hash exchanges: event dedup, publisher-version dedup, final aggregate;
    # the publisher names reach the events through one broadcast.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastExchange") == 1
    assert "WindowGroupLimit" in plan


def test_stored_tables_are_compressed_with_zstd(spark):
    from admart.session import new_work_dir
    from admart.sources.warehouse import Warehouse

    wh = Warehouse(spark, new_work_dir(spark, "test-zstd"))
    rows = spark.range(3).selectExpr("id", "date '2026-03-01' AS day")
    for stored in (wh.replace_table(rows, "plain"), wh.replace_table(rows, "dated", "day")):
        assert all(".zstd." in f for f in stored.inputFiles()) and stored.count() == 3
