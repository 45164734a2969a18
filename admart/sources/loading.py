"""Loading delivered event files into the raw table, and validating copies.

Files are read with the declared raw schema and appended as they are.  Each
load lands its rows under a new batch id, in the raw table and, where it
validates them, in the quarantine table, and then records what it loaded in a
ledger.  A restart that meets recorded deliveries skips them.  A batch that was
written but not recorded gives its id to the next load, which first removes
what that batch left in either table, so every delivery is loaded exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.sources.schemas import AD_EVENTS, RAW_EVENT_COLUMNS
from admart.sources.warehouse import Warehouse

LEDGER = "loaded_files"
RAW_TABLE = "raw_ad_events"
QUARANTINE_TABLE = "quarantine"
BATCH = "batch_id"
# Files whose schemas are read at the same time.
SCHEMA_READERS = 16


class SchemaMismatch(ValueError):
    """A delivered file lacks a declared column or holds it with another type."""


class QuarantineMismatch(RuntimeError):
    """Good and bad copies do not add up to the input."""


def check_file_schema(spark: SparkSession, path: str) -> None:
    """Reject a file whose columns are missing or mistyped (metadata only)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in AD_EVENTS.fields:
        if field.name not in found:
            problems.append(f"missing {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def has_declared_schema(spark: SparkSession, path: str) -> bool:
    try:
        check_file_schema(spark, path)
    except SchemaMismatch:
        return False
    return True


def _unloaded(warehouse: Warehouse, deliveries: Iterable[str]) -> list[str]:
    """Those deliveries that the ledger doesn't list."""
    spark = warehouse.spark
    if not warehouse.exists(LEDGER):
        warehouse.create(spark.createDataFrame([], f"path string, {BATCH} long"), LEDGER)
    offered = spark.createDataFrame([(d,) for d in set(deliveries)], "path string")
    return sorted(r.path for r in offered.join(warehouse.read(LEDGER), "path", "left_anti").collect())


def _load_batch(warehouse: Warehouse, deliveries: Sequence[str], parts: dict[str, DataFrame], expected: int | None = None) -> None:
    """Append each table's rows under one new batch id, check their number if it is known, then record the deliveries."""
    batch_id = 1 + (warehouse.read(LEDGER).agg(F.max(BATCH)).first()[0] or 0)
    for table in (RAW_TABLE, QUARANTINE_TABLE):
        if warehouse.exists(table):
            warehouse.drop_partitions(table, BATCH, [batch_id])
    for table, rows in parts.items():
        batch = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        if not warehouse.exists(table):
            warehouse.create(batch, table, BATCH)
        warehouse.append(batch, table, BATCH)
    if expected is not None:
        added = {table: warehouse.read(table).filter(F.col(BATCH) == batch_id).count() for table in parts}
        if sum(added.values()) != expected:
            raise QuarantineMismatch(f"{added} rows were added of {expected} delivered ones")
    warehouse.append(warehouse.spark.createDataFrame([(d, batch_id) for d in deliveries], f"path string, {BATCH} long"), LEDGER)


def load_event_files(warehouse: Warehouse, files: Sequence[str]) -> tuple[list[str], list[str]]:
    """Append every not-yet-loaded file to the raw table.

    Returns ``(loaded, rejected)`` file lists.  Good files of one call form
    one batch; rejected files are not loaded and not recorded.
    """
    spark = warehouse.spark
    fresh = _unloaded(warehouse, files)
    with ThreadPoolExecutor(SCHEMA_READERS) as readers:
        fits = list(readers.map(lambda f: has_declared_schema(spark, f), fresh))
    good = [f for f, ok in zip(fresh, fits) if ok]
    if good:
        _load_batch(warehouse, good, {RAW_TABLE: spark.read.schema(AD_EVENTS).parquet(*good).select(*RAW_EVENT_COLUMNS)})
    return good, [f for f, ok in zip(fresh, fits) if not ok]


def raw_table(warehouse: Warehouse) -> DataFrame:
    """The loaded raw events, in raw column order."""
    return warehouse.read(RAW_TABLE, RAW_EVENT_COLUMNS)


# Event types a raw copy may carry, compared after lower-casing.
VALID_EVENT_TYPES = ["impression", "viewable_impression", "click"]


def invalid_reasons() -> Column:
    """The raw-contract rules a copy breaks, in rule order (empty when it is good)."""
    missing_key = F.col("event_id").isNull() | F.col("event_timestamp").isNull() | F.col("_loaded_at").isNull()
    bad_type = F.coalesce(~F.lower("event_type").isin(*VALID_EVENT_TYPES), F.lit(True))
    bad_filled = F.coalesce(~F.col("is_filled").isin(0, 1), F.lit(False))
    bad_money = (
        F.col("revenue_usd").isNull() | F.col("bid_floor_usd").isNull() | (F.col("bid_floor_usd") < 0)
    )
    checks = [
        (missing_key, "missing_key"),
        (bad_type, "bad_event_type"),
        (bad_filled, "bad_is_filled"),
        (F.coalesce(bad_money, F.lit(True)), "bad_money"),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )


def split_valid(raw_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` copies; bad copies carry a ``reasons`` list, good ones pass unchanged."""
    tagged = raw_events.withColumn("reasons", invalid_reasons())
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return good, bad


def quarantine(warehouse: Warehouse, raw_events: DataFrame, delivery: str) -> DataFrame:
    """Add a delivery's good copies to the raw table and its bad ones, with reasons, to the quarantine table.

    ``delivery`` names it in the ledger that ``load_event_files`` uses too, so
    both may fill the same tables, and a delivery that is there already adds
    nothing.  The numbers of rows added are checked against the input's before
    the delivery counts as loaded.  Returns all quarantined copies.
    """
    good, bad = split_valid(raw_events.select(*RAW_EVENT_COLUMNS))
    if _unloaded(warehouse, [delivery]):
        _load_batch(warehouse, [delivery], {RAW_TABLE: good, QUARANTINE_TABLE: bad}, expected=raw_events.count())
    return warehouse.read(QUARANTINE_TABLE, bad.columns)
