"""Dashboard, customer-list and identity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studiobook.operators import customers as cust_ops
from studiobook.operators import reports
from studiobook.plans.common import Tables

# Reference SQL (DuckDB) for the exact reports.
SEARCH_CUSTOMERS_SQL = """
WITH m AS (SELECT customer_id, full_name, email FROM customers
           WHERE contains(lower(full_name), 'mar') OR contains(lower(email), 'mar')),
r AS (SELECT *, row_number() OVER (ORDER BY lower(trim(full_name, ' ')) ASC NULLS LAST,
                                   customer_id) AS position FROM m)
SELECT customer_id, full_name, email, CAST(position AS INTEGER) AS position FROM r
WHERE position > 0 AND position <= 50
"""

CUSTOMER_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, session_at, package_id, total FROM bookings
           WHERE customer_id IN (SELECT customer_id FROM customers)),
h AS (SELECT customer_id, booking_id, session_at, package_id, total,
        CAST(row_number() OVER w AS INTEGER) AS seq,
        CAST(sum(coalesce(total, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS DECIMAL(28,2)) AS running_spend
      FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY session_at, booking_id))
SELECT * FROM h
UNION ALL
SELECT customer_id, NULL, NULL, NULL, NULL, 0, CAST(0 AS DECIMAL(28,2)) FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM b)
"""

PACKAGE_CATALOG_STATS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, package_id, session_at, total FROM bookings),
s AS (SELECT package_id, count(*) AS n, sum(total) AS rev, max(session_at) AS last
      FROM b WHERE package_id IS NOT NULL GROUP BY ALL)
SELECT p.package_id, p.name, p.is_active, coalesce(s.n, 0) AS n_bookings,
       CAST(coalesce(s.rev, 0) AS DECIMAL(28,2)) AS revenue, s.last AS last_session_at
FROM packages p LEFT JOIN s USING (package_id)
"""

DASHBOARD_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, session_at, total FROM bookings
           WHERE CAST(session_at AS DATE) >= DATE '2024-01-01'
             AND CAST(session_at AS DATE) < DATE '2025-01-01')
SELECT CAST(date_trunc('month', session_at) AS DATE) AS month, false AS is_total,
       count(*) AS n_bookings, count(DISTINCT customer_id) AS n_customers,
       sum(total) AS revenue FROM b GROUP BY 1
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT customer_id), sum(total) FROM b
"""

BOOKING_STATUS_BREAKDOWN_SQL = """
WITH b AS (SELECT DISTINCT booking_id, session_at, status, total FROM bookings)
SELECT CAST(date_trunc('month', session_at) AS DATE) AS month,
       lower(trim(status, ' ')) AS status, count(*) AS n_bookings, sum(total) AS revenue
FROM b GROUP BY ALL
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, package_id, session_at, total FROM bookings),
l AS (SELECT DISTINCT * FROM booking_addon_lines),
q AS (SELECT booking_id, sum(quantity) AS qty FROM l GROUP BY ALL),
s AS (SELECT customer_id, count(*) AS n, sum(total) AS spend, min(session_at) AS first,
             max(session_at) AS last, count(DISTINCT package_id) AS np, sum(q.qty) AS qty
      FROM b LEFT JOIN q USING (booking_id) GROUP BY ALL)
SELECT c.customer_id, coalesce(s.n, 0) AS n_bookings,
       CAST(coalesce(s.spend, 0) AS DECIMAL(28,2)) AS total_spend,
       s.first AS first_session_at, s.last AS last_session_at,
       coalesce(s.np, 0) AS n_packages, CAST(coalesce(s.qty, 0) AS BIGINT) AS addon_quantity
FROM customers c LEFT JOIN s USING (customer_id)
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', session_at) AS DATE) AS month
           FROM bookings),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY ALL),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
k AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER)
             AS month_offset, count(*) AS n_active
      FROM a JOIN c USING (customer_id) GROUP BY ALL)
SELECT k.cohort_month, k.month_offset, k.n_active, z.cohort_size,
       k.n_active / z.cohort_size AS retention
FROM k JOIN z USING (cohort_month)
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = """
SELECT lower(trim(email, ' ')) AS email, min(customer_id) AS canonical_id,
       list_sort(list(customer_id)) AS member_ids, count(*) AS n_accounts
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LINK_CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'e:' || lower(trim(email, ' ')) AS key FROM customers
  WHERE email IS NOT NULL
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
e AS (SELECT DISTINCT k1.customer_id AS a, k2.customer_id AS b
      FROM k k1 JOIN k k2 USING (key)),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
p AS (SELECT a AS customer_id, min(b) AS person_id FROM r GROUP BY ALL),
all_p AS (SELECT c.customer_id, coalesce(p.person_id, c.customer_id) AS person_id
          FROM customers c LEFT JOIN p USING (customer_id))
SELECT customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM all_p
"""

BOOKING_LEAD_TIME_BY_CHANNEL_SQL = """
WITH b AS (SELECT DISTINCT booking_id, channel, session_at, created_at FROM bookings),
l AS (SELECT *, CAST(session_at AS DATE) - CAST(created_at AS DATE) AS lead FROM b)
SELECT CAST(date_trunc('month', session_at) AS DATE) AS month, channel, count(*) AS n_bookings,
       CAST(avg(lead) AS DOUBLE) AS mean_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
       count(*) FILTER (WHERE lead = 0) / count(*) AS same_day_share
FROM l GROUP BY ALL
"""

NO_SHOW_RATE_BY_PACKAGE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, package_id, session_at, lower(trim(status, ' ')) AS s
           FROM bookings WHERE package_id IS NOT NULL)
SELECT CAST(date_trunc('month', session_at) AS DATE) AS month, package_id,
       count(*) AS n_bookings, count(*) FILTER (WHERE s = 'cancelled') AS n_cancelled,
       count(*) FILTER (WHERE s = 'no_show') AS n_no_show,
       count(*) FILTER (WHERE s = 'cancelled') / count(*) AS cancel_rate,
       count(*) FILTER (WHERE s = 'no_show') / count(*) AS no_show_rate
FROM b GROUP BY ALL
"""

ADDON_REVENUE_SHARE_SQL = """
WITH l AS (SELECT DISTINCT * FROM booking_addon_lines
           WHERE addon_id IN (SELECT addon_id FROM addons)),
a AS (SELECT booking_id, coalesce(sum(amount), 0) AS amount FROM l GROUP BY booking_id),
b AS (SELECT DISTINCT booking_id, package_id, session_at, total FROM bookings
      WHERE package_id IS NOT NULL)
SELECT CAST(date_trunc('month', b.session_at) AS DATE) AS month, b.package_id,
       count(*) AS n_bookings, count(a.booking_id) AS n_with_addons,
       CAST(coalesce(sum(b.total), 0) AS DECIMAL(28,2)) AS booking_revenue,
       CAST(coalesce(sum(a.amount), 0) AS DECIMAL(28,2)) AS addon_revenue,
       CASE WHEN coalesce(sum(b.total), 0) > 0
            THEN CAST(coalesce(sum(a.amount), 0) AS DOUBLE) / CAST(sum(b.total) AS DOUBLE)
       END AS addon_share
FROM b LEFT JOIN a ON a.booking_id = b.booking_id GROUP BY 1, 2
"""

REPEAT_PACKAGE_RATE_SQL = """
WITH b AS (SELECT DISTINCT booking_id, customer_id, session_at, package_id FROM bookings
           WHERE session_at IS NOT NULL),
s AS (SELECT package_id, lead(package_id) OVER (PARTITION BY customer_id
                                                ORDER BY session_at, booking_id) AS next_package
      FROM b)
SELECT package_id, count(*) AS n_followed,
       count(*) FILTER (WHERE next_package = package_id) AS n_kept,
       count(*) FILTER (WHERE next_package = package_id) / count(*) AS keep_rate
FROM s WHERE package_id IS NOT NULL AND next_package IS NOT NULL GROUP BY ALL
"""


def search_customers(spark: SparkSession, root: str, text: str = "mar", limit: int = 50,
                     offset: int = 0) -> DataFrame:
    """A page of the customer list filtered by ``text``."""
    return reports.search_customers(Tables(spark, root).customers, text, limit, offset)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's bookings in order with sequence number and running spend."""
    t = Tables(spark, root)
    return reports.customer_history(t.customers, t.bookings)


def package_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """The package catalogue with booking count, revenue and last session."""
    t = Tables(spark, root)
    return reports.package_catalog(t.packages, t.bookings)


def dashboard_summary(spark: SparkSession, root: str, start: str = "2024-01-01",
                      end: str = "2025-01-01") -> DataFrame:
    """Monthly bookings, customers and revenue in [start, end) with a grand total."""
    return reports.dashboard_summary(Tables(spark, root).bookings, start, end)


def booking_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and revenue per month and normalised status."""
    return reports.status_breakdown(Tables(spark, root).bookings)


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """All-time figures per customer account."""
    t = Tables(spark, root)
    return reports.customer_spend_summary(t.customers, t.bookings, t.booking_addon_lines)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of first-booking cohorts by months since the first booking."""
    return reports.cohort_retention(Tables(spark, root).bookings)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct customers per month."""
    return reports.approx_distinct_customers_by_month(Tables(spark, root).bookings)


def approx_total_quantiles_by_package(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of booking totals per package."""
    return reports.approx_total_quantiles(Tables(spark, root).bookings)


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share an email, with the oldest id as canonical."""
    return cust_ops.merge_duplicate_customers(Tables(spark, root).customers)


def link_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """People as connected groups of accounts sharing an email or a phone."""
    return cust_ops.link_customer_identities(Tables(spark, root).customers)


def booking_lead_time_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead customers book, per session month and sales channel."""
    return reports.lead_time_by_channel(Tables(spark, root).bookings)


def no_show_rate_by_package(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation and no-show rates per package and month."""
    return reports.outcome_rates_by_package(Tables(spark, root).bookings)


def addon_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """How much of each package's monthly revenue comes from add-ons."""
    t = Tables(spark, root)
    return reports.addon_revenue_share(t.bookings, t.booking_addon_lines, t.addons)


def repeat_package_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often customers book the same package again next time, per package."""
    return reports.repeat_package_rate(Tables(spark, root).bookings)
