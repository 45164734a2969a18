"""Raw file loading with a ledger, and validation of raw copies."""

import glob

import pytest
from pyspark.sql import functions as F

from admart.session import new_work_dir
from admart.sources import loading
from admart.sources.schemas import AD_EVENTS
from admart.sources.warehouse import Warehouse
from builders import event


def test_files_load_once_and_mistyped_files_are_rejected(spark):
    work = new_work_dir(spark, "test-load")
    rows = [event("a"), event("a"), event("b", country=None, event_type="Click ")]
    df = spark.createDataFrame(rows, AD_EVENTS)
    df.limit(2).coalesce(1).write.parquet(f"{work}/in/one")
    df.select(*reversed(df.columns)).coalesce(1).write.parquet(f"{work}/in/two")
    df.withColumn("publisher_id", F.col("publisher_id").cast("int")).coalesce(1).write.parquet(f"{work}/in/bad")
    files = sorted(glob.glob(f"{work.removeprefix('file:')}/in/*/*.parquet"))
    wh = Warehouse(spark, f"{work}/wh")
    loaded, rejected = loading.load_event_files(wh, files)
    assert len(loaded) == 2 and len(rejected) == 1 and "/bad/" in rejected[0]
    again, _ = loading.load_event_files(wh, files)
    assert again == []
    out = sorted(tuple(r) for r in loading.raw_table(wh).collect())
    expected = sorted([tuple(r) for r in df.limit(2).collect()] + [tuple(r) for r in df.collect()])
    assert out == expected


def test_quarantine_keeps_earlier_deliveries(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-quarantine"))
    for name in ("first", "second"):
        loading.quarantine(wh, spark.createDataFrame([event(name), event(name, filled=7)], AD_EVENTS), name)
    assert sorted(r.event_id for r in wh.read(loading.RAW_TABLE).collect()) == ["first", "second"]
    assert wh.read("quarantine").count() == 2


@pytest.mark.parametrize("first", ["files", "quarantine"])
def test_loader_and_quarantine_share_their_tables(spark, monkeypatch, first):
    work = new_work_dir(spark, "test-share")
    wh = Warehouse(spark, f"{work}/wh")
    spark.createDataFrame([event("file")], AD_EVENTS).coalesce(1).write.parquet(f"{work}/in")
    files = spark.read.parquet(f"{work}/in").inputFiles()
    delivery = spark.createDataFrame([event("good"), event("bad", filled=7)], AD_EVENTS)
    loads = {"files": lambda: loading.load_event_files(wh, files), "quarantine": lambda: loading.quarantine(wh, delivery, "monday")}
    whole = wh.append

    def stop_between_tables(rows, table, *args, **kwargs):
        if table == loading.QUARANTINE_TABLE:
            raise InterruptedError
        whole(rows, table, *args, **kwargs)

    order = sorted(loads, key=lambda name: name != first)
    for name in order:
        if name == "quarantine":
            monkeypatch.setattr(wh, "append", stop_between_tables)
            with pytest.raises(InterruptedError):
                loads[name]()
            monkeypatch.setattr(wh, "append", whole)
    for name in [*order, *order]:
        loads[name]()
    assert sorted(r.event_id for r in loading.raw_table(wh).collect()) == ["file", "good"]
    assert [r.event_id for r in wh.read(loading.QUARANTINE_TABLE).collect()] == ["bad"]


def test_quarantine_splits_copies_by_rule_in_order(spark):
    rows = [
        event("ok", event_type="Click"),
        event("space", event_type="click "),
        event("flag", filled=2),
        event(None, event_type=None, filled=7),
    ]
    df = spark.createDataFrame(rows, AD_EVENTS)
    good, bad = loading.split_valid(df)
    reasons = {r.event_id: r.reasons for r in bad.collect()}
    assert [r.event_id for r in good.collect()] == ["ok"]
    assert reasons == {"space": ["bad_event_type"], "flag": ["bad_is_filled"],
                       None: ["missing_key", "bad_event_type", "bad_is_filled"]}
    assert good.count() + bad.count() == df.count()
