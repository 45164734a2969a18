"""Stored tables: date-range replacement, incremental runs and the daily schedule."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from admart.config import RunConfig
from admart.plans import jobs, marts
from admart.session import checkpoint_root, new_work_dir
from admart.sources.warehouse import Warehouse
from builders import event, raw_tables

RUN = RunConfig(as_of="2026-03-29 12:00:00", start_date="2026-03-02", lookback_days=10)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_replace_date_range_keeps_other_dates_and_empties_window_dates(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-range"))
    base = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 2)), (3, dt.date(2026, 3, 3))], "x int, d date"
    )
    wh.replace_table(base, "t", "d")
    new = spark.createDataFrame([(9, dt.date(2026, 3, 2)), (8, dt.date(2026, 3, 9))], "x int, d date")
    for _ in range(2):
        wh.replace_date_range(new, "t", "d", "2026-03-02", "2026-03-03")
        assert rows(wh.read("t"), "x", "d") == [(1, dt.date(2026, 3, 1)), (9, dt.date(2026, 3, 2))]


def test_replaced_dates_are_written_only_once(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-once"))
    wh.replace_table(spark.createDataFrame([(1, dt.date(2026, 3, 1))], "x int, d date"), "t", "d")
    evaluated = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            evaluated.add(len(batch))
            yield batch

    new = spark.createDataFrame([(9, dt.date(2026, 3, 2))], "x int, d date").mapInPandas(count, "x int, d date")
    folders = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    wh.replace_date_range(new, "t", "d", "2026-03-01", "2026-03-02")
    assert rows(wh.read("t"), "x") == [(9,)]
    assert evaluated.value == 1
    assert set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) == folders


def test_stored_fact_is_grouped_and_gathered_by_date_in_one_shuffle(spark):
    mart = mart_with(spark, [event(f"e{i}", at=f"2026-03-{20 + i % 5} 10:00:00", country=None if i % 3 else "US") for i in range(40)])
    mart.build_dimensions(["dim_publishers"])
    events = mart.full_events(RUN)
    plain = marts.fact_daily(events, mart.dim_publishers())
    gathered = marts.fact_daily(events, mart.dim_publishers(), 3)
    plan = gathered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(date" in plan
    assert sorted(map(str, gathered.collect())) == sorted(map(str, plain.collect()))


def mart_with(spark, events):
    return jobs.Mart(Warehouse(spark, new_work_dir(spark, "test-mart")), raw_tables(spark, events))


def test_correction_into_window_leaves_two_rows_until_full_refresh(spark):
    events = [event("x", at="2026-03-10 10:00:00", loaded="2026-03-10 11:00:00"),
              event("x", at="2026-03-25 10:00:00", loaded="2026-03-26 11:00:00")]
    mart = mart_with(spark, events)
    mart.build_dimensions()
    mart.full_events(RUN.at("2026-03-20 12:00:00"), loaded_only=True)
    mart.incremental_events(RUN, loaded_only=True)
    assert rows(mart.events(), "event_id", "event_date") == [("x", dt.date(2026, 3, 10)), ("x", dt.date(2026, 3, 25))]
    mart.full_events(RUN)
    assert rows(mart.events(), "event_id", "event_date") == [("x", dt.date(2026, 3, 25))]


def test_emptied_date_disappears_from_staging_and_fact(spark):
    events = [event("only22", at="2026-03-22 10:00:00", loaded="2026-03-22 11:00:00"),
              event("only22", at="2026-03-23 10:00:00", loaded="2026-03-24 11:00:00"),
              event("old", at="2026-03-05 10:00:00")]
    mart = mart_with(spark, events)
    mart.build_dimensions()
    mart.full_events(RUN.at("2026-03-22 18:00:00"), loaded_only=True)
    mart.full_fact()
    assert dt.date(2026, 3, 22) in {r.date for r in mart.fact().collect()}
    for _ in range(2):
        mart.incremental_events(RUN, loaded_only=True)
        mart.incremental_fact(RUN)
    assert rows(mart.events(), "event_id", "event_date") == [("old", dt.date(2026, 3, 5)), ("only22", dt.date(2026, 3, 23))]
    assert sorted(r.date for r in mart.fact().collect()) == [dt.date(2026, 3, 5), dt.date(2026, 3, 23)]


def test_daily_run_is_repeatable_and_stores_test_results(spark):
    events = [event(f"e{i}", at=f"2026-03-{10 + i:02d} 10:00:00") for i in range(15)]
    mart = mart_with(spark, events)
    mart.build_dimensions()
    mart.full_events(RUN.at("2026-03-20 18:00:00"))
    mart.full_fact()
    first = rows(jobs.daily_scheduled_run(mart, RUN), "table_name", "rows")
    again = rows(jobs.daily_scheduled_run(mart, RUN), "table_name", "rows")
    assert first == again
    assert dict(first)["stg_ad_events"] == 15
    results = mart.warehouse.read(jobs.TEST_RESULTS)
    assert results.count() == 20
    status = mart.warehouse.read(jobs.RUN_STATUS).collect()
    assert [s.status for s in status] == ["passed"]
    assert spark.table("fct_ad_events_daily").count() == mart.fact().count()


def test_data_tests_flag_a_failing_model(spark):
    events = [event("dup", filled=3)]
    mart = mart_with(spark, events)
    mart.build_dimensions()
    mart.full_events(RUN)
    mart.full_fact()
    results, failed = mart.run_data_tests(RUN)
    bad = {(r.model, r.column_name, r.check): r.failures for r in results.collect() if r.failures}
    assert failed and bad == {("stg_ad_events", "is_filled", "accepted_values"): 1}


def test_replay_resumes_after_a_stop(spark):
    events = [event(f"e{i}", at=f"2026-03-{5 + i:02d} 10:00:00", loaded=f"2026-03-{5 + i:02d} 12:00:00") for i in range(20)]
    mart = mart_with(spark, events)
    full = jobs.daily_run_replay(mart, dt.date(2026, 3, 10), dt.date(2026, 3, 24), "2026-03-01")
    expected = rows(full, "date", "ad_requests")
    # A second call finds every day done and changes nothing.
    assert rows(jobs.daily_run_replay(mart, dt.date(2026, 3, 10), dt.date(2026, 3, 24), "2026-03-01"), "date", "ad_requests") == expected
    assert sum(r[1] for r in expected) == 20


def test_one_pass_stages_what_each_run_of_a_schedule_stages_by_itself(spark, monkeypatch):
    # "a" moves out of the window, back, and past the run; "b" has exact repeats; "c" loads late.
    events = [event("a", at="2026-03-05 10:00:00", loaded="2026-03-05 11:00:00"),
              event("a", at="2026-03-02 10:00:00", loaded="2026-03-11 11:00:00", revenue="0.030000"),
              event("a", at="2026-03-13 20:00:00", loaded="2026-03-13 11:00:00", revenue="0.040000"),
              event("b", at="2026-03-10 10:00:00"), event("b", at="2026-03-10 10:00:00"),
              event("b", at="2026-03-10 10:00:00", revenue="0.020000"),
              event("c", at="2026-03-04 10:00:00", loaded="2026-03-14 17:00:00"),
              event("d", at="2026-03-31 10:00:00", loaded="2026-03-09 10:00:00"),
              event("d", at="2026-03-09 10:00:00", loaded="2026-03-08 10:00:00")]
    mart = mart_with(spark, events)
    plain = mart_with(spark, events)
    plain.build_dimensions(("dim_publishers",))
    runs = [RunConfig(as_of=f"2026-03-{day} 18:00:00", start_date="2026-03-01") for day in range(10, 17)]
    plain.full_events(runs[0], loaded_only=True)
    plain.full_fact()
    for run in runs[1:]:
        plain.incremental_events(run, loaded_only=True)
        plain.incremental_fact(run)
    passes = []
    stage_runs = jobs.staging.stage_runs
    monkeypatch.setattr(jobs.staging, "stage_runs", lambda *a: passes.append(1) or stage_runs(*a))
    replayed = jobs.daily_run_replay(mart, dt.date(2026, 3, 10), dt.date(2026, 3, 16), "2026-03-01")
    assert sorted(map(str, mart.events().collect())) == sorted(map(str, plain.events().collect()))
    assert sorted(map(str, replayed.collect())) == sorted(map(str, plain.fact().collect()))
    assert passes == [1]


def test_a_failing_replacement_leaves_the_old_dates(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-range"))
    day = lambda n: F.date_add(F.lit("2026-03-01").cast("date"), n)
    old = spark.range(3).select("id", day(F.col("id").cast("int")).alias("date"))
    wh.replace_table(old, "t", "date")
    broken = old.withColumn("id", F.raise_error(F.lit("broken on purpose")).cast("long"))
    with pytest.raises(Exception, match="broken on purpose"):
        wh.replace_date_range(broken, "t", "date", "2026-03-01", "2026-03-03")
    assert wh.read("t").count() == 3
    wh.replace_date_range(old.filter("id = 1").withColumn("id", F.lit(9).cast("long")), "t", "date", "2026-03-01", "2026-03-02")
    assert sorted(r.id for r in wh.read("t").collect()) == [2, 9]


def test_first_daily_run_builds_everything_in_full(spark):
    events = [event(f"e{i}", at=f"2026-03-{3 + i:02d} 10:00:00") for i in range(20)]
    mart = mart_with(spark, events)
    counts = dict(rows(jobs.daily_scheduled_run(mart, RUN), "table_name", "rows"))
    # A full refresh keeps dates before the lookback window too.
    assert counts["stg_ad_events"] == 20 and counts["fct_ad_events_daily"] == 20


def test_repair_replaces_only_wrong_dates_and_equals_a_full_refresh(spark):
    events = [event("late", at="2026-03-05 10:00:00", loaded="2026-03-28 11:00:00"),
              event("moved", at="2026-03-10 10:00:00", loaded="2026-03-10 11:00:00"),
              event("moved", at="2026-03-25 10:00:00", loaded="2026-03-26 11:00:00"),
              event("fine", at="2026-03-12 10:00:00"), event("twin", at="2026-03-12 10:00:00")]
    mart = mart_with(spark, events)
    mart.build_dimensions()
    mart.full_events(RUN.at("2026-03-20 12:00:00"), loaded_only=True)
    mart.full_fact()
    mart.incremental_events(RUN, loaded_only=True)
    mart.incremental_fact(RUN)
    repaired = rows(jobs.repair_late_dates(mart, RUN, loaded_only=True), "date", "ad_requests")
    assert repaired == [(dt.date(2026, 3, 5), 1), (dt.date(2026, 3, 12), 2), (dt.date(2026, 3, 25), 1)]
    assert rows(mart.events(), "event_id") == [("fine",), ("late",), ("moved",), ("twin",)]
    wrong = {dt.date(2026, 3, 5), dt.date(2026, 3, 10)}
    assert {r.day for r in mart.warehouse.read(jobs.REPAIRED).collect()} == wrong
    assert rows(jobs.repair_late_dates(mart, RUN, loaded_only=True), "date", "ad_requests") == repaired
    assert mart.warehouse.read(jobs.REPAIRED).count() == 0


def test_staged_events_are_moved_once_on_their_way_to_the_table(spark, monkeypatch):
    mart = mart_with(spark, [event("a", at="2026-03-10 10:00:00"), event("b", at="2026-03-11 10:00:00")])
    written = []
    append = Warehouse.append
    monkeypatch.setattr(Warehouse, "append", lambda self, df, table, *a, **k: written.append((table, k.get("gathered"))) or append(self, df, table, *a, **k))
    assert mart.full_events(RUN).count() == 2
    assert written == [(f"{jobs.EVENTS}__next", True)]
