"""Typed scans of the raw tables.

Each raw table is one Parquet dataset named after the table under a location.
Reading with the declared schema keeps types stable whatever the file holds
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from admart.sources.schemas import RAW


def table_path(location: str, name: str) -> str:
    """Path of a raw table's Parquet dataset under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Typed scan of one raw table (``ad_events``, ``publishers``, ``campaigns``, ``ad_units``)."""
    schema = RAW[name]
    return spark.read.schema(schema).parquet(table_path(location, name)).select(*schema.fieldNames())


@dataclass(frozen=True)
class RawTables:
    """The four raw tables of one location, scanned lazily."""

    events: DataFrame
    publishers: DataFrame
    campaigns: DataFrame
    ad_units: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "RawTables":
        return cls(
            events=source_scan(spark, "ad_events", location),
            publishers=source_scan(spark, "publishers", location),
            campaigns=source_scan(spark, "campaigns", location),
            ad_units=source_scan(spark, "ad_units", location),
        )
