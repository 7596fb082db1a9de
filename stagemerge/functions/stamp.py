"""The modification stamp written on updated rows.

Updated rows get the run's start time as a UTC wall-clock timestamp rounded
half up to whole milliseconds.  The value is fixed once per run on the
driver, so every row of a run carries the same stamp, a retried run can be
given the same clock, and the session time zone plays no part.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(now: datetime | None = None) -> datetime:
    """``now`` as a naive UTC datetime; naive input is taken as UTC already."""
    if now is None:
        now = datetime.now(timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return now


def round_to_millis(now: datetime) -> datetime:
    """Round half up to whole milliseconds."""
    millis, micros = divmod(now.microsecond, 1000)
    rounded = now.replace(microsecond=millis * 1000)
    if micros >= 500:
        rounded += timedelta(milliseconds=1)
    return rounded


def stamp_text(now: datetime | None = None) -> str:
    stamp = round_to_millis(utc_wall_clock(now))
    return stamp.strftime("%Y-%m-%d %H:%M:%S.") + f"{stamp.microsecond // 1000:03d}"


def stamp_literal(now: datetime | None = None) -> Column:
    """A TIMESTAMP_NTZ literal holding the rounded UTC wall clock."""
    return F.lit(stamp_text(now)).cast("timestamp_ntz")
