"""The audit of the stored tables before a load or a training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studiobook.operators import audit
from studiobook.plans.common import Tables
from studiobook.session import new_work_dir
from studiobook.sources.sinks import write_snapshot

_B = "(SELECT DISTINCT booking_id, customer_id, package_id, total, created_at, session_at FROM bookings)"
_L = "(SELECT DISTINCT * FROM booking_addon_lines)"
_C = "(SELECT DISTINCT customer_id, email, phone FROM customers)"

# Reference SQL (DuckDB): each rule on its own.
AUDIT_BOOKING_DATA_SQL = f"""
SELECT 'repeated_booking' AS check_name, 'bookings' AS table_name, count(*) AS n_checked,
       count(*) - count(DISTINCT booking_id) AS n_failed FROM bookings
UNION ALL SELECT 'unknown_customer', 'bookings', count(*),
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM {_B}
UNION ALL SELECT 'missing_package', 'bookings', count(*), count(*) FILTER (WHERE package_id IS NULL) FROM {_B}
UNION ALL SELECT 'unknown_package', 'bookings', count(*),
  count(*) FILTER (WHERE package_id NOT IN (SELECT package_id FROM packages)) FROM {_B}
UNION ALL SELECT 'missing_total', 'bookings', count(*), count(*) FILTER (WHERE total IS NULL) FROM {_B}
UNION ALL SELECT 'negative_total', 'bookings', count(*), count(*) FILTER (WHERE total < 0) FROM {_B}
UNION ALL SELECT 'created_after_session', 'bookings', count(*),
  count(*) FILTER (WHERE created_at > session_at) FROM {_B}
UNION ALL SELECT 'unknown_booking', 'booking_addon_lines', count(*),
  count(*) FILTER (WHERE booking_id NOT IN (SELECT booking_id FROM bookings)) FROM {_L}
UNION ALL SELECT 'unknown_addon', 'booking_addon_lines', count(*),
  count(*) FILTER (WHERE addon_id NOT IN (SELECT addon_id FROM addons)) FROM {_L}
UNION ALL SELECT 'bad_quantity', 'booking_addon_lines', count(*), count(*) FILTER (WHERE quantity < 1) FROM {_L}
UNION ALL SELECT 'no_contact', 'customers', count(*),
  count(*) FILTER (WHERE email IS NULL AND phone IS NULL) FROM {_C}
UNION ALL SELECT 'shared_email', 'customers', count(*), count(*) FILTER (WHERE lower(trim(email, ' ')) IN (
  SELECT lower(trim(email, ' ')) FROM {_C} WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) FROM {_C}
"""


def audit_booking_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count the rows that break each rule; store their keys with the rule's name.

    Each table is read once: its rows are checked against all rules together, and
    only their keys and broken rules are kept for the counts and the offenders.
    """
    t = Tables(spark, root)
    folder = out or new_work_dir(spark, "audit")
    checked = write_snapshot(
        audit.check_bookings(t.bookings, t.customers, t.packages)
        .unionByName(audit.check_lines(t.booking_addon_lines, t.bookings, t.addons))
        .unionByName(audit.check_customers(t.customers)), f"{folder}/checked")
    write_snapshot(audit.offenders(checked), f"{folder}/offenders")
    return audit.count_checks(checked)
