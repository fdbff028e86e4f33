"""UTC calendar fields of timestamps, whatever the session time zone.

Spark evaluates ``to_date``, ``dayofmonth`` and ``date_trunc`` in the session
time zone.  Shifting the instant by the session zone's offset first makes the
session-zone fields equal the UTC fields, so results do not depend on how the
caller configured the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall(ts: Column | str) -> Column:
    """A timestamp whose session-zone wall clock is ``ts``'s UTC wall clock."""
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def utc_day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(utc_wall(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant starting the UTC hour that contains ``ts``."""
    return F.from_utc_timestamp(F.date_trunc("hour", utc_wall(ts)), F.current_timezone())


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse wall-clock text as UTC; NULL when it does not match ``pattern``."""
    return F.from_utc_timestamp(F.try_to_timestamp(_c(text), F.lit(pattern)), F.current_timezone())
