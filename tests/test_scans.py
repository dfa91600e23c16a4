"""Date filters of reports reach the scan of the booking table."""

import contextlib
import io

from studiobook.operators.customers import customer_current_package
from studiobook.plans.common import Tables
from studiobook.plans.reporting import customer_history, dashboard_summary


def _pushed(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return [x for x in text.getvalue().splitlines() if x.startswith("PushedFilters")]


def test_date_filters_are_pushed(spark, small_root):
    t = Tables(spark, small_root)
    current = customer_current_package(t.customers, t.bookings, "2025-07-01")
    assert any("LessThan(session_at,2025-07-01" in x for x in _pushed(current))
    year = dashboard_summary(spark, small_root)
    assert any("GreaterThanOrEqual(session_at," in x for x in _pushed(year))


def test_idle_customers_are_found_from_ids_alone(spark, small_root):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        customer_history(spark, small_root).explain("formatted")
    read = [x for x in text.getvalue().splitlines() if x.startswith("ReadSchema")]
    assert "ReadSchema: struct<customer_id:bigint>" in read[-1:]
