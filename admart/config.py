"""Run arguments shared by every job.

A run never reads the clock: ``as_of`` is an explicit wall-clock time with no
time zone, so the delete and the insert of one run see the same "today".
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publisher versions written before this date are ignored by staging.
PUBLISHER_HISTORY_START = "2023-01-01"


def ts_ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(str(value)).cast("date")


@dataclass(frozen=True)
class RunConfig:
    """The arguments of one run.

    as_of:          the run's wall-clock time; later events are dropped.
    start_date:     first event date kept by a full refresh.
    lookback_days:  an incremental run recomputes ``as_of.date - lookback``
                    through ``as_of.date``, both ends included (eleven dates
                    for the default ten days).
    """

    as_of: str = "2026-03-31 18:00:00"
    start_date: str = "2026-03-01"
    lookback_days: int = 10

    @property
    def as_of_dt(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.as_of)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of_dt.date()

    @property
    def window_start(self) -> dt.date:
        return self.as_of_date - dt.timedelta(days=self.lookback_days)

    @property
    def window(self) -> tuple[dt.date, dt.date]:
        """Inclusive date range an incremental run replaces."""
        return self.window_start, self.as_of_date

    def at(self, as_of: str | dt.datetime) -> "RunConfig":
        if isinstance(as_of, dt.datetime):
            as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
        return replace(self, as_of=as_of)
