"""The whole sheet load: a second load of the same batch changes nothing."""

import pytest
from pyspark.sql import functions as F

from studiobook.plans.common import Tables
from studiobook.plans.loading import build_customer_dimension, load_sheet_batch, stored_customers


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reload_is_idempotent(spark, scale, tmp_path):
    import os
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    first = load_sheet_batch(t.sheet_rows, t.bookings, t.customers, t.packages, t.addons,
                             t.booking_addon_lines, str(tmp_path / "one"))
    second = load_sheet_batch(t.sheet_rows, first.bookings, first.customers, t.packages,
                              t.addons, first.addon_lines, str(tmp_path / "two"))
    for a, b in ((first.bookings, second.bookings), (first.addon_lines, second.addon_lines)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert second.dimension.where("is_new").count() == 0
    assert second.customers.count() == first.customers.count()
    counts = first.counts.agg(*[F.sum(c).alias(c) for c in
                                ("rows_read", "rows_rejected", "rows_superseded",
                                 "rows_loaded")]).first()
    assert counts["rows_read"] == t.sheet_rows.count()
    assert counts["rows_read"] == (counts["rows_rejected"] + counts["rows_superseded"]
                                   + counts["rows_loaded"])
    assert first.quarantine.count() == counts["rows_rejected"]
    assert set(first.quarantine.columns) >= {"source_file", "source_row", "reasons"}


def test_new_people_join_the_stored_customer_table_once(spark, small_root, tmp_path):
    """Another session finds old and new accounts in one table and adds nobody."""
    accounts = str(tmp_path / "accounts")
    first = build_customer_dimension(spark, small_root, str(tmp_path / "one"), accounts)
    new = first.where("is_new").count()
    assert new > 0
    other = spark.newSession()
    customers = Tables(other, small_root).customers
    stored = stored_customers(customers, accounts)
    assert stored.count() == customers.count() + new
    again = build_customer_dimension(other, small_root, str(tmp_path / "two"), accounts)
    assert again.where("is_new").count() == 0
    assert again.drop("is_new").exceptAll(
        other.read.parquet(str(tmp_path / "one/dimension")).drop("is_new")).isEmpty()
    again = stored_customers(customers, accounts)
    assert again.exceptAll(stored).isEmpty() and again.count() == stored.count()
