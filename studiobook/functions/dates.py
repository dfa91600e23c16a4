"""Calendar helpers; timestamps are wall-clock values without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def session_date(col="session_at") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_c(col))


def month_start(col="session_at") -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")
