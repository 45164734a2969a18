"""Date filters.  Written on the raw columns so they reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.config import date_lit, ts_ntz


def history_filter(df: DataFrame, ts_col: str, start_date: str | dt.date) -> DataFrame:
    """Rows whose date of ``ts_col`` is on or after ``start_date``."""
    return df.filter(F.to_date(F.col(ts_col)) >= date_lit(start_date))


def date_range_filter(df: DataFrame, ts_col: str, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Rows whose date of ``ts_col`` lies in ``[lo, hi]``, both ends included."""
    d = F.to_date(F.col(ts_col))
    return df.filter(d.between(date_lit(lo), date_lit(hi)))


def drop_future(df: DataFrame, ts_col: str, as_of: str) -> DataFrame:
    """Rows with ``ts_col <= as_of``."""
    return df.filter(F.col(ts_col) <= ts_ntz(as_of))


def loaded_by(df: DataFrame, as_of: str, loaded_col: str = "_loaded_at") -> DataFrame:
    """The copies a run at ``as_of`` could see: loaded at or before it."""
    return df.filter(F.col(loaded_col) <= ts_ntz(as_of))


def lookback_filter(df: DataFrame, ts_col: str, as_of: str, days: int = 10) -> DataFrame:
    """Rows dated from ``as_of``'s date minus ``days`` through that date, both ends included."""
    end = dt.datetime.fromisoformat(as_of).date()
    return date_range_filter(df, ts_col, end - dt.timedelta(days=days), end)
