"""Clock and calendar helpers.

The warehouse stamps loads and validity intervals in America/Chicago
wall-clock time without a zone (``timestamp_ntz``); the scheduler fires in
UTC.  A run reads the clock once and passes it on as a literal, so every row a
run writes carries the same instant and Catalyst can fold the arithmetic.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Chicago"
# "Still valid" end of an open validity interval.
OPEN_END = dt.datetime(9999, 12, 31)
RETENTION_DAYS = 7


def to_local_time(ts: Column, src: str = "UTC", dst: str = LOCAL_ZONE) -> Column:
    """Convert a zone-less timestamp read in ``src`` to wall-clock time in ``dst``."""
    return F.convert_timezone(F.lit(src), F.lit(dst), ts.cast("timestamp_ntz"))


def local_wall_clock(instant_utc: dt.datetime, zone: str = LOCAL_ZONE) -> dt.datetime:
    """Wall-clock time in ``zone`` of one UTC instant, daylight saving included."""
    aware = instant_utc.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def open_end() -> Column:
    return ts_lit(OPEN_END)


def load_date(ts: Column) -> Column:
    """The calendar day of a load time (time of day dropped)."""
    return F.to_date(ts)


def retention_cutoff(today: dt.date, days: int = RETENTION_DAYS) -> dt.datetime:
    """Midnight ``days`` before ``today``; loads at or after it are retained."""
    return dt.datetime.combine(today - dt.timedelta(days=days), dt.time())


def run_clock(run_at_utc: dt.datetime, zone: str = LOCAL_ZONE) -> "RunClock":
    return RunClock(run_at_utc, local_wall_clock(run_at_utc, zone))


class RunClock:
    """The instant of one scheduled run, in UTC and in local wall-clock time."""

    def __init__(self, utc: dt.datetime, local: dt.datetime):
        self.utc = utc
        self.local = local

    @property
    def today(self) -> dt.date:
        # The scheduler's date, which the retention rule counts back from.
        return self.utc.date()

    @property
    def tag(self) -> str:
        return self.utc.strftime("%Y%m%dT%H%M%SZ")

    def __repr__(self) -> str:
        return f"RunClock(utc={self.utc}, local={self.local})"
