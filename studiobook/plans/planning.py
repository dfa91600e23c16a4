"""Planning jobs: occupancy of the studio and expected bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studiobook.operators import planning
from studiobook.plans.common import Tables
from studiobook.session import new_work_dir
from studiobook.sources.sinks import write_snapshot

TESTED_FROM, FORECAST_FROM = "2025-07-01", "2026-01-01"

# Reference SQL (DuckDB): one running sum over all instants.
STUDIO_OCCUPANCY_SQL = """
WITH s AS (SELECT DISTINCT b.booking_id, b.session_at AS a, b.session_at + to_minutes(p.duration_minutes) AS z
           FROM bookings b JOIN packages p USING (package_id)
           WHERE p.duration_minutes > 0 AND lower(trim(b.status, ' ')) <> 'cancelled'),
e AS (SELECT t, sum(d) AS d FROM (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT z, -1 FROM s)
      GROUP BY ALL HAVING sum(d) <> 0),
r AS (SELECT t AS from_at, lead(t) OVER (ORDER BY t) AS to_at,
             CAST(sum(d) OVER (ORDER BY t) AS BIGINT) AS n_sessions FROM e)
SELECT * FROM r WHERE n_sessions > 0
"""


def studio_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions run at once at any time."""
    t = Tables(spark, root)
    return planning.studio_occupancy(t.bookings, t.packages)


def forecast_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each package's expected bookings in the next six months, with a backtest."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "booking-forecast")
    return write_snapshot(planning.forecast_bookings(t.bookings, t.packages, TESTED_FROM, FORECAST_FROM),
                          f"{folder}/forecast")
