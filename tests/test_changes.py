"""The change feed rules on hand-made feeds, with odd orders and repeats."""

import datetime as dt
from decimal import Decimal

from studiobook.operators.changes import apply_changes, bookings_as_of
from studiobook.schemas import BOOKING_CHANGES, BOOKING_STATE


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def state(spark, rows):
    return spark.createDataFrame(rows, BOOKING_STATE)


def feed(spark, rows):
    full = [(cid, bid, op, at, at + dt.timedelta(days=late), cust, pkg, sess, st, tot, "api")
            for cid, bid, op, at, late, cust, pkg, sess, st, tot in rows]
    return spark.createDataFrame(full, BOOKING_CHANGES)


def as_dict(df):
    return {r["booking_id"]: r.asDict() for r in df.collect()}


BASE = [(1, 10, "PKG-1", ts(1), "confirmed", Decimal("100.00"), None),
        (2, 20, "PKG-2", ts(2), "confirmed", Decimal("200.00"), None),
        (2, 20, "PKG-2", ts(2), "confirmed", Decimal("200.00"), None)]


def test_rules(spark):
    changes = feed(spark, [
        # booking 1: update then a late update made earlier (placed by changed_at)
        (101, 1, "update", ts(5), 0, None, None, None, "completed", None),
        (102, 1, "update", ts(4), 9, None, "PKG-9", None, "paid", None),
        # booking 2: delete, then an update that must do nothing, then an insert
        (103, 2, "delete", ts(3), 0, None, None, None, None, None),
        (104, 2, "update", ts(4), 0, None, None, None, "ghost", None),
        (105, 2, "insert", ts(6), 0, 7, None, ts(20), "confirmed", Decimal("5.00")),
        # booking 3: update of an absent row does nothing
        (106, 3, "update", ts(3), 0, 3, "PKG-3", ts(9), "confirmed", Decimal("1.00")),
        # booking 4: insert delivered twice, two changes at the same instant
        (107, 4, "insert", ts(2), 0, 4, "PKG-4", ts(8), "pending", Decimal("9.00")),
        (107, 4, "insert", ts(2), 0, 4, "PKG-4", ts(8), "pending", Decimal("9.00")),
        (109, 4, "update", ts(7), 0, None, None, None, "b", None),
        (108, 4, "update", ts(7), 0, None, None, None, "a", None),
    ])
    out = as_dict(apply_changes(state(spark, BASE), changes))
    assert set(out) == {1, 2, 4}
    assert out[1]["status"] == "completed" and out[1]["package_id"] == "PKG-9"
    assert out[1]["last_change_id"] == 101
    assert out[2]["customer_id"] == 7 and out[2]["package_id"] is None
    assert out[2]["last_change_id"] == 105
    assert out[4]["status"] == "b" and out[4]["last_change_id"] == 109


def test_untouched_rows_keep_values_and_null_change(spark):
    out = as_dict(apply_changes(state(spark, BASE), feed(spark, [])))
    assert out[1]["last_change_id"] is None and out[1]["total"] == Decimal("100.00")
    assert len(out) == 2


def test_applying_twice_changes_nothing(spark):
    changes = feed(spark, [
        (1, 1, "update", ts(5), 0, None, None, None, "x", None),
        (2, 2, "delete", ts(5), 0, None, None, None, None, None),
        (3, 9, "insert", ts(5), 0, 9, "P", ts(9), "new", None),
    ])
    once = apply_changes(state(spark, BASE), changes)
    twice = apply_changes(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_as_of_ignores_later_changes(spark):
    changes = feed(spark, [(1, 1, "update", ts(5), 0, None, None, None, "late", None),
                           (2, 1, "update", ts(2), 0, None, None, None, "early", None)])
    out = as_dict(bookings_as_of(state(spark, BASE), changes, "2025-01-03 00:00:00"))
    assert out[1]["status"] == "early"
