"""Jobs driven by the booking app's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.functions import month_start
from studiobook.operators import changes as change_ops
from studiobook.operators import history, popularity
from studiobook.plans.common import Tables
from studiobook.session import new_work_dir
from studiobook.sources.sinks import write_snapshot, write_table
from studiobook.sources.tables import by_booking, distinct_bookings

# Reference SQL (DuckDB): the feed applied per booking with window functions.
APPLY_CHANGES_TEMPLATE = """
WITH s AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at, status, total
           FROM {stored}),
c AS (SELECT DISTINCT * FROM booking_changes WHERE {change_filter}),
e AS (SELECT booking_id, 0 AS phase, CAST(NULL AS TIMESTAMP) AS changed_at,
             CAST(NULL AS BIGINT) AS change_id, 'stored' AS op, customer_id, package_id,
             session_at, status, total FROM s
      UNION ALL
      SELECT booking_id, 1, changed_at, change_id, op, customer_id, package_id, session_at,
             status, total FROM c),
a AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY phase DESC,
               changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
        FROM e WHERE op IN ('stored', 'insert', 'delete')) WHERE rn = 1 AND op <> 'delete'),
u AS (SELECT e.* FROM e JOIN a USING (booking_id)
      WHERE e.op = 'update' AND (a.phase = 0 OR e.changed_at > a.changed_at
            OR (e.changed_at = a.changed_at AND e.change_id > a.change_id))),
f AS (SELECT booking_id,
        arg_max(customer_id, (changed_at, change_id)) FILTER (WHERE customer_id IS NOT NULL) AS cu,
        arg_max(package_id, (changed_at, change_id)) FILTER (WHERE package_id IS NOT NULL) AS pk,
        arg_max(session_at, (changed_at, change_id)) FILTER (WHERE session_at IS NOT NULL) AS se,
        arg_max(status, (changed_at, change_id)) FILTER (WHERE status IS NOT NULL) AS st,
        arg_max(total, (changed_at, change_id)) FILTER (WHERE total IS NOT NULL) AS tt,
        arg_max(change_id, (changed_at, change_id)) AS last_id
      FROM u GROUP BY ALL)
SELECT a.booking_id, coalesce(f.cu, a.customer_id) AS customer_id,
       coalesce(f.pk, a.package_id) AS package_id, coalesce(f.se, a.session_at) AS session_at,
       coalesce(f.st, a.status) AS status, coalesce(f.tt, a.total) AS total,
       coalesce(f.last_id, a.change_id) AS last_change_id
FROM a LEFT JOIN f USING (booking_id)
"""

APPLY_BOOKING_CHANGES_SQL = APPLY_CHANGES_TEMPLATE.format(stored="bookings", change_filter="TRUE")

BOOKINGS_AS_OF_SQL = APPLY_CHANGES_TEMPLATE.format(
    stored="bookings", change_filter="changed_at < TIMESTAMP '2025-07-01 00:00:00'")

REFRESH_POPULARITY_INCREMENTAL_SQL = f"""
WITH snap AS ({APPLY_BOOKING_CHANGES_SQL}),
agg AS (
  SELECT CAST(date_trunc('month', session_at) AS DATE) AS month, package_id,
         count(*) AS n_bookings, sum(total) AS revenue
  FROM snap WHERE package_id IS NOT NULL GROUP BY ALL)
SELECT month, package_id, n_bookings, revenue,
       n_bookings / sum(n_bookings) OVER (PARTITION BY month) AS share
FROM agg
"""

BUILD_BOOKING_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT booking_id, CAST(NULL AS TIMESTAMP) AS since, CAST(NULL AS BIGINT) AS change_id,
             'stored' AS op, customer_id, package_id, session_at, status, total FROM bookings
      UNION ALL
      SELECT DISTINCT booking_id, changed_at, change_id, op, customer_id, package_id, session_at,
             status, total FROM booking_changes),
l AS (SELECT *, count(*) FILTER (WHERE op <> 'update') OVER (PARTITION BY booking_id
             ORDER BY since NULLS FIRST, change_id NULLS FIRST) AS life FROM e),
r AS (SELECT booking_id, since, change_id,
             life > 0 AND first_value(op) OVER w <> 'delete' AS here,
             last_value(customer_id IGNORE NULLS) OVER w AS customer_id,
             last_value(package_id IGNORE NULLS) OVER w AS package_id,
             last_value(session_at IGNORE NULLS) OVER w AS session_at,
             last_value(status IGNORE NULLS) OVER w AS status,
             last_value(total IGNORE NULLS) OVER w AS total
      FROM l WINDOW w AS (PARTITION BY booking_id, life ORDER BY since NULLS FIRST, change_id NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT *, CASE WHEN here THEN {'c': customer_id, 'p': package_id, 's': session_at, 't': status,
                                     'm': total} END AS state
      FROM r QUALIFY row_number() OVER (PARTITION BY booking_id, since ORDER BY change_id DESC) = 1),
d AS (SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY booking_id
                                                                    ORDER BY since NULLS FIRST)),
v AS (SELECT *, lead(since) OVER (PARTITION BY booking_id ORDER BY since NULLS FIRST) AS valid_to FROM d)
SELECT booking_id, CAST(row_number() OVER (PARTITION BY booking_id ORDER BY since NULLS FIRST) AS INTEGER)
         AS version, since AS valid_from, valid_to, customer_id, package_id, session_at, status, total
FROM v WHERE here
"""

AS_OF = "2025-07-01 00:00:00"


def apply_booking_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the folder's change feed to its booking table as a new snapshot."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "bookings-snapshot")
    return write_snapshot(change_ops.apply_changes(t.bookings, t.booking_changes),
                          f"{folder}/bookings")


def bookings_as_of(spark: SparkSession, root: str, instant: str = AS_OF) -> DataFrame:
    """The booking table as it stood at ``instant``."""
    t = Tables(spark, root)
    return change_ops.bookings_as_of(t.bookings, t.booking_changes, instant)


def build_booking_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every version that each booking ever had, with the time span in which it held."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "booking-history")
    return write_snapshot(history.booking_history(t.bookings, t.booking_changes), f"{folder}/history")


def touched_months(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Months holding a changed booking's old or new session.

    A booking without a session time has a null month, which is kept so the
    refresh matches a full recompute.
    """
    ids = changes.select("booking_id").distinct()
    old = before.join(ids, "booking_id", "left_semi").select(month_start("session_at")
                                                             .alias("month"))
    new = by_booking(after).join(ids, "booking_id", "left_semi").select(
        month_start("session_at").alias("month"))
    return old.unionByName(new).distinct()


def refresh_month_popularity(snapshot: DataFrame, months: DataFrame, path: str) -> None:
    """Rewrite the stored popularity partitions of ``months`` from ``snapshot``.

    A touched month left without packaged bookings gets one marker row with
    n_bookings 0, since a partition cannot be overwritten with no rows;
    :func:`read_month_popularity` drops such rows.
    """
    rows = snapshot.withColumn("month", month_start("session_at"))
    rows = rows.join(months, rows["month"].eqNullSafe(months["month"]), "left_semi")
    fresh = popularity.month_package_popularity(rows)
    seen = fresh.select("month").distinct()
    empty = (months.join(seen, months["month"].eqNullSafe(seen["month"]), "left_anti")
             .select("month", F.lit(None).cast("string").alias("package_id"),
                     F.lit(0).cast("bigint").alias("n_bookings"),
                     F.lit(None).cast("decimal(28,2)").alias("revenue"),
                     F.lit(None).cast("double").alias("share")))
    write_table(fresh.unionByName(empty), path, "overwrite", ["month"])


def read_month_popularity(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored, month-partitioned package popularity table."""
    return (spark.read.parquet(path).where(F.col("n_bookings") > 0)
            .select("month", "package_id", "n_bookings", "revenue", "share"))


def refresh_popularity_incremental(spark: SparkSession, root: str,
                                   out: str | None = None) -> DataFrame:
    """Store package popularity, apply the change feed, refresh only touched months."""
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "popularity-refresh")
    path = f"{folder}/month_package_popularity"
    write_table(popularity.month_package_popularity(t.bookings), path, "errorifexists",
                ["month"])
    before = distinct_bookings(t.bookings.select("booking_id", "session_at"))
    after = write_snapshot(change_ops.apply_changes(t.bookings, t.booking_changes),
                           f"{folder}/bookings")
    months = touched_months(before, after, t.booking_changes)
    refresh_month_popularity(after, months, path)
    return read_month_popularity(spark, path)
