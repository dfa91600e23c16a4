"""Monthly summaries, the add-on detail table and the merged export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studiobook.operators import customers as cust_ops
from studiobook.operators import affinity, details, popularity
from studiobook.plans.common import Tables
from studiobook.session import new_work_dir, work_root
from studiobook.sources.sinks import (
    export_csv, read_exported_csv, table_checksum, write_snapshot,
)
from studiobook.sources.versions import commit_version, latest_version, new_version

# Reference SQL (DuckDB, tables as views under their names) for the summaries.
MONTH_PACKAGE_POPULARITY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, package_id, session_at, total FROM bookings),
agg AS (
  SELECT CAST(date_trunc('month', session_at) AS DATE) AS month, package_id,
         count(*) AS n_bookings, sum(total) AS revenue
  FROM b WHERE package_id IS NOT NULL GROUP BY ALL)
SELECT month, package_id, n_bookings, revenue,
       n_bookings / sum(n_bookings) OVER (PARTITION BY month) AS share
FROM agg
"""

TOP_PACKAGES_BY_MONTH_SQL = f"""
WITH pop AS ({MONTH_PACKAGE_POPULARITY_SQL}),
r AS (SELECT month, package_id, n_bookings,
             row_number() OVER (PARTITION BY month ORDER BY n_bookings DESC, package_id) AS rank
      FROM pop)
SELECT month, CAST(rank AS INTEGER) AS rank, package_id, n_bookings FROM r WHERE rank <= 3
"""

BOOKING_ADDON_DETAILS_SQL = """
WITH l AS (SELECT DISTINCT * FROM booking_addon_lines),
s AS (SELECT booking_id, addon_id, sum(quantity) AS quantity, sum(amount) AS amount
      FROM l GROUP BY ALL),
b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at FROM bookings)
SELECT s.booking_id, s.addon_id, b.customer_id, b.package_id,
       CAST(date_trunc('month', b.session_at) AS DATE) AS month, a.name AS addon_name,
       CAST(s.quantity AS BIGINT) AS quantity, s.amount
FROM s JOIN b USING (booking_id) JOIN addons a USING (addon_id)
"""

MONTH_ADDON_POPULARITY_SQL = f"""
SELECT month, addon_id, count(*) AS n_bookings, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(amount) AS revenue
FROM ({BOOKING_ADDON_DETAILS_SQL}) d GROUP BY ALL
"""

MONTH_PACKAGE_ADDON_COOCCURRENCE_SQL = f"""
WITH d AS ({BOOKING_ADDON_DETAILS_SQL}),
p AS ({MONTH_PACKAGE_POPULARITY_SQL}),
c AS (SELECT month, package_id, addon_id, count(*) AS n_bookings
      FROM d WHERE package_id IS NOT NULL GROUP BY ALL)
SELECT c.month, c.package_id, c.addon_id, c.n_bookings,
       c.n_bookings / p.n_bookings AS attach_rate
FROM c JOIN p USING (month, package_id)
"""

USER_MONTHLY_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at, total FROM bookings),
l AS (SELECT DISTINCT * FROM booking_addon_lines),
q AS (SELECT booking_id, sum(quantity) AS qty FROM l GROUP BY ALL)
SELECT b.customer_id, CAST(date_trunc('month', b.session_at) AS DATE) AS month,
       count(*) AS n_bookings, count(DISTINCT b.package_id) AS n_packages,
       CAST(coalesce(sum(q.qty), 0) AS BIGINT) AS addon_quantity, sum(b.total) AS spend
FROM b LEFT JOIN q USING (booking_id) GROUP BY ALL
"""

EXPORT_MERGED_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at, total FROM bookings),
l AS (SELECT DISTINCT * FROM booking_addon_lines),
s AS (SELECT booking_id, addon_id, CAST(sum(quantity) AS BIGINT) AS quantity,
             sum(amount) AS amount FROM l GROUP BY ALL)
SELECT b.booking_id, b.customer_id, c.full_name AS customer_name, c.email, b.package_id,
       p.name AS package_name, CAST(b.session_at AS DATE) AS booking_date,
       CAST(date_trunc('month', b.session_at) AS DATE) AS month, b.total, s.addon_id,
       a.name AS addon_name, s.quantity, s.amount
FROM b LEFT JOIN s USING (booking_id)
LEFT JOIN customers c ON c.customer_id = b.customer_id
LEFT JOIN packages p ON p.package_id = b.package_id
LEFT JOIN addons a ON a.addon_id = s.addon_id
"""

CUSTOMER_CURRENT_PACKAGE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at FROM bookings
           WHERE package_id IS NOT NULL AND session_at < TIMESTAMP '2025-07-01 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY session_at DESC, booking_id DESC) AS rn FROM b)
SELECT c.customer_id, r.package_id, r.session_at AS last_package_at
FROM customers c LEFT JOIN r ON r.customer_id = c.customer_id AND r.rn = 1
"""


FREQUENT_ADDON_BUNDLES_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT booking_id, addon_id FROM booking_addon_lines
  WHERE booking_id IN (SELECT booking_id FROM bookings) AND addon_id IN (SELECT addon_id FROM addons)),
n AS (SELECT count(DISTINCT booking_id) AS n FROM b),
s AS (SELECT booking_id, addon_id AS last, [addon_id] AS items FROM b
      UNION ALL
      SELECT s.booking_id, b.addon_id, list_append(s.items, b.addon_id)
      FROM s JOIN b ON b.booking_id = s.booking_id AND b.addon_id > s.last),
f AS (SELECT items, count(*) AS c FROM s GROUP BY ALL
      HAVING count(*) * 5000 >= (SELECT n FROM n)),
e AS (SELECT items, c, unnest(items) AS addon_id FROM f WHERE len(items) > 1)
SELECT array_to_string(e.items, '+') AS bundle, CAST(len(e.items) AS INTEGER) AS n_addons,
       e.c AS n_bookings, e.c / n.n AS support, e.c / n.n / product(one.c / n.n) AS lift
FROM e JOIN f one ON one.items = [e.addon_id] CROSS JOIN n GROUP BY e.items, e.c, n.n
"""


def frequent_addon_bundles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every frequent set of add-ons bought together, also as one headed CSV file."""
    folder = out or new_work_dir(spark, "addon-bundles")
    stored = write_snapshot(affinity.frequent_bundles(booking_addon_details(spark, root)),
                            f"{folder}/bundles")
    export_csv(stored, f"{folder}/csv", single_file=True)
    return stored


def month_package_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, revenue and share of each package in each month."""
    return popularity.month_package_popularity(Tables(spark, root).bookings)


def top_packages_by_month(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most booked packages of each month."""
    pop = popularity.month_package_popularity(Tables(spark, root).bookings)
    return popularity.top_k_by_month(pop, "package_id", k)


def booking_addon_details(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's add-on line with its customer, package, month and name."""
    t = Tables(spark, root)
    return details.booking_addon_details(t.booking_addon_lines, t.bookings, t.addons)


def month_addon_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, quantity and revenue of each add-on in each month."""
    return popularity.month_addon_popularity(booking_addon_details(spark, root))


def month_package_addon_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often each add-on sells with each package per month, with attach rate."""
    t = Tables(spark, root)
    d = details.booking_addon_details(t.booking_addon_lines, t.bookings, t.addons)
    return popularity.month_package_addon_cooccurrence(
        d, popularity.month_package_popularity(t.bookings))


def user_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: bookings, packages, add-on quantity and spend."""
    t = Tables(spark, root)
    return popularity.user_monthly_summary(t.bookings, t.booking_addon_lines)


ARTIFACTS = ("month_package_popularity", "month_addon_popularity",
             "month_package_addon_cooccurrence", "user_monthly_summary")


def build_popularity_artifacts(spark: SparkSession, root: str,
                               out: str | None = None) -> DataFrame:
    """Compute and store the four monthly artifacts as one new version.

    The version goes below ``out`` (default: a fixed folder in the working
    root) and replaces the previous one for readers of
    :func:`read_popularity_artifact` once its manifest is written.  The package
    popularity is stored first and the co-occurrence attach rates are
    computed from the stored copy, so the artifacts agree.  Each is also
    exported as headed CSV.  Returns the stored package popularity.
    """
    t = Tables(spark, root)
    version = new_version(out or f"{work_root(spark)}/studiobook/popularity-artifacts")
    pkg = store_artifacts(t.bookings, t.booking_addon_lines, t.addons, version)
    commit_version(spark, version, artifacts=",".join(ARTIFACTS))
    return pkg


def store_artifacts(bookings: DataFrame, lines: DataFrame, addons: DataFrame,
                    version: str) -> DataFrame:
    """Write the four artifacts below ``version``, also as CSV; return the package popularity."""
    pkg = write_snapshot(popularity.month_package_popularity(bookings),
                         f"{version}/month_package_popularity")
    d = write_snapshot(details.booking_addon_details(lines, bookings, addons),
                       f"{version}/booking_addon_details")
    stored = {
        "month_package_popularity": pkg,
        "month_addon_popularity": write_snapshot(
            popularity.month_addon_popularity(d), f"{version}/month_addon_popularity"),
        "month_package_addon_cooccurrence": write_snapshot(
            popularity.month_package_addon_cooccurrence(d, pkg),
            f"{version}/month_package_addon_cooccurrence"),
        "user_monthly_summary": write_snapshot(
            popularity.user_monthly_summary(bookings, lines), f"{version}/user_monthly_summary"),
    }
    for name, df in stored.items():
        export_csv(df, f"{version}/csv/{name}")
    return pkg


def read_popularity_artifact(spark: SparkSession, artifacts_root: str,
                             name: str) -> DataFrame:
    """Artifact ``name`` from the newest complete version below ``artifacts_root``."""
    version = latest_version(spark, artifacts_root)
    if version is None:
        raise FileNotFoundError(f"no complete artifact version below {artifacts_root}")
    return spark.read.parquet(f"{version}/{name}")


def export_merged_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the denormalised bookings table and export it as one headed CSV folder.

    The CSV is read back and compared with the stored table by row count and
    hash sums (one scan each, no shuffle); a difference fails the job.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "merged-bookings")
    merged = write_snapshot(
        details.merge_bookings(t.bookings, t.customers, t.packages, t.booking_addon_lines,
                               t.addons), f"{folder}/table")
    export_csv(merged, f"{folder}/csv")
    back = read_exported_csv(spark, f"{folder}/csv", merged.schema)
    if table_checksum(merged) != table_checksum(back):
        raise RuntimeError("merged bookings CSV does not read back equal to the table")
    return merged


def customer_current_package(spark: SparkSession, root: str, as_of: str = "2025-07-01",
                             out: str | None = None) -> DataFrame:
    """Each customer's package of their latest packaged booking before ``as_of``.

    Writes the customer table with the new package_id as a new snapshot.
    """
    t = Tables(spark, root)
    current = cust_ops.customer_current_package(t.customers, t.bookings, as_of)
    folder = out or new_work_dir(spark, "customers")
    stored = write_snapshot(current, f"{folder}/current_package")
    write_snapshot(cust_ops.with_current_package(t.customers, stored), f"{folder}/customers")
    return stored

