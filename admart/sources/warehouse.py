"""Stored tables: catalog-managed Parquet tables in one database.

Tables are managed, so dropping a table or a partition also removes its
files.  A date-partitioned table supports replacing a date range: the
recomputed rows replace the partitions they fall in once all are written, and
then the range's dates that no longer have rows are dropped.  A query that
fails leaves the table as it was, and repeating a replacement changes nothing.
One writer at a time is assumed, as with the daily schedule.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators.joins import input_bytes

PART_BYTES = 32 * 1024 * 1024
LEAST_BYTES = 4 * 1024 * 1024
# Event ids are random letters and digits, which zstd stores in about half the bytes that snappy takes.
COMPRESSION = "zstd"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


class Warehouse:
    """A database of stored tables at a shared location."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = _ident(database or f"admart_{uuid.uuid4().hex[:12]}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    # ---- names and reads -------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name(table))
        return df.select(*columns) if columns else df

    def publish_view(self, df: DataFrame, view: str) -> str:
        """Expose a model to SQL under ``view`` without storing it."""
        df.createOrReplaceTempView(_ident(view))
        return view

    # ---- whole-table writes ------------------------------------------------
    def create(self, df: DataFrame, table: str, partition_by: str | None = None) -> None:
        """(Re)create an empty table with ``df``'s schema, partition column last."""
        cols = [c for c in df.columns if c != partition_by] + ([partition_by] if partition_by else [])
        shaped = df.select(*cols)
        # An overwrite then replaces only the partitions it has rows for.
        part = f", partitionOverwriteMode 'dynamic') PARTITIONED BY (`{partition_by}`)" if partition_by else ")"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(shaped)}) USING parquet OPTIONS (compression '{COMPRESSION}'{part}")

    def append(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        overwrite: bool = False,
        gathered: bool = False,
    ) -> None:
        """Append rows; positional, so columns are put in the table's order first.

        ``overwrite`` replaces the partitions that the rows fall in.

        Partitioned writes are rebalanced on the partition column (adaptive
        execution splits large dates into several tasks) and sorted within
        each file for min/max skipping.  ``gathered`` rows come together by
        partition column from their query, or ``in_parts``, so they are not
        moved again.
        """
        target = self.spark.table(self.name(table)).columns
        shaped = df.select(*target)
        if partition_by and not gathered:
            shaped = shaped.hint("rebalance", partition_by)
        if sort_by:
            shaped = shaped.sortWithinPartitions(*sort_by)
        shaped.write.insertInto(self.name(table), overwrite=overwrite)
        # The rows may have been written through another session (a streaming
        # micro-batch); drop this session's cached listing of the table.
        self.spark.catalog.refreshTable(self.name(table))

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> DataFrame:
        """Rebuild a whole table from its query; returns the stored table in ``df``'s column order.

        The rows are written to a side table first and swapped in by a
        catalog rename, so readers see the old table until the new one is
        complete, and a failed write leaves the old table in place.
        """
        side = f"{table}__next"
        self.create(df, side, partition_by)
        self.append(df, side, partition_by, sort_by, gathered=gathered)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"ALTER TABLE {self.name(side)} RENAME TO {self.name(table)}")
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table, df.columns)

    # ---- date ranges ---------------------------------------------------------
    def partitions(self, table: str) -> list[str]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [r[0] for r in rows]

    def parts_per_date(self, table: str) -> int:
        """In how many parts to gather the rows of one date, for tasks that each read about ``PART_BYTES`` of files.

        Unless the table is small, all dates together have four parts a core, so no core waits for one with two whole dates.
        """
        dates, size, cores = max(1, len(self.partitions(table))), input_bytes(self.read(table)) or 0, self.spark.sparkContext.defaultParallelism
        spread = -(-4 * cores // dates) if size > cores * LEAST_BYTES else 1
        return max(spread, 1 + size // (dates * PART_BYTES))

    def in_parts(self, df: DataFrame) -> DataFrame:
        """``df`` in few enough tasks that each may write a file for every date, so its rows need not be moved by date.

        Every core gets as many tasks as keep the files read for one under
        ``PART_BYTES``; small tables get fewer tasks than there are cores.
        """
        size, cores = input_bytes(df) or 0, self.spark.sparkContext.defaultParallelism
        return df.coalesce(min(cores * (1 + size // (cores * PART_BYTES)), 1 + size // LEAST_BYTES))

    def drop_dates(self, table: str, column: str, lo: str | dt.date, hi: str | dt.date) -> None:
        """Drop the stored partitions of ``column`` dated in ``[lo, hi]``."""
        lo_d, hi_d = _as_date(lo), _as_date(hi)
        wanted = {f"{column}={d.isoformat()}" for d in _days(lo_d, hi_d)}
        present = [p for p in self.partitions(table) if p in wanted]
        if present:
            specs = ", ".join(f"PARTITION (`{column}` = '{p.split('=', 1)[1]}')" for p in sorted(present))
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def drop_partitions(self, table: str, column: str, values: list) -> None:
        """Drop the stored partitions of ``column`` holding any of ``values``."""
        wanted = {f"{column}={v}" for v in values}
        present = sorted(p for p in self.partitions(table) if p in wanted)
        if present:
            specs = ", ".join(f"PARTITION (`{column}` = '{p.split('=', 1)[1]}')" for p in present)
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def replace_dates(
        self, df: DataFrame, table: str, column: str, dates: list[dt.date], sort_by: Sequence[str] = (), gathered: bool = False
    ) -> None:
        """Replace the partitions of an explicit set of dates (rows of other dates are rejected)."""
        if not dates:
            return
        before = self._files(table, column, dates)
        self.append(df.filter(F.col(column).isin(*[F.lit(d) for d in dates])), table, column, sort_by, overwrite=True, gathered=gathered)
        # A date that keeps a file from before got no rows.
        kept = before & self._files(table, column, dates)
        self.drop_partitions(table, column, sorted({re.search(f"/{column}=([^/]*)/", f)[1] for f in kept}))

    def _files(self, table: str, column: str, dates: list[dt.date]) -> set[str]:
        """The files that hold the rows of some dates, from the table's listing."""
        return set(self.read(table).filter(F.col(column).isin(*[F.lit(d) for d in dates])).inputFiles())

    def replace_date_range(
        self,
        df: DataFrame,
        table: str,
        column: str,
        lo: str | dt.date,
        hi: str | dt.date,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Replace a date range with its recomputed rows.

        Rows of ``df`` outside the range are rejected, so other dates are never
        touched.  Dates in the range that get no new rows end up empty, and
        running the same replacement again gives the same table.
        """
        self.replace_dates(df, table, column, _days(_as_date(lo), _as_date(hi)), sort_by, gathered)
