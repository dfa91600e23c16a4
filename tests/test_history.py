"""Booking versions: their law at random instants, and odd sequences of changes."""

import datetime as dt
import random

from studiobook.operators.changes import bookings_as_of
from studiobook.operators.history import booking_history
from studiobook.plans.common import Tables
from studiobook.schemas import BOOKING_CHANGES, BOOKINGS


def _at(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_history_gives_the_table_of_any_instant(spark, odd_root):
    t = Tables(spark, odd_root)
    history = booking_history(t.bookings, t.booking_changes).cache()
    rng = random.Random(8)
    for _ in range(6):
        instant = _at(rng.uniform(-5, 370))
        held = history.where(f"""(valid_from IS NULL OR valid_from < TIMESTAMP_NTZ '{instant}')
                              AND (valid_to IS NULL OR valid_to >= TIMESTAMP_NTZ '{instant}')""")
        want = bookings_as_of(t.bookings, t.booking_changes, instant).drop("last_change_id")
        columns = want.columns
        assert held.select(*columns).exceptAll(want).isEmpty()
        assert want.exceptAll(held.select(*columns)).isEmpty()


def test_versions_of_one_busy_booking(spark):
    """Made-up changes: ties, a step without effect, deletions, and changes over many days."""
    def change(i, day, op, status=None, hour=0):
        customer = 7 if op == "insert" else None
        return (i, 1, op, _at(day, hour), _at(day), customer, None, None, status, None, "api")

    changes = [change(1, 1, "update", "a"), change(2, 1, "update", "b"),   # one instant, one step
               change(3, 1, "update", "b", 5),                             # no effect
               change(4, 2, "delete"), change(5, 2, "update", "x", 3),     # nothing to update
               change(6, 3, "delete"), change(7, 3, "insert", "b", 2),
               change(8, 4, "delete"), change(9, 4, "insert", "b"),        # same outcome in one step
               *[change(10 + d, 5 + d, "update", "cd"[d % 2]) for d in range(40)]]
    booking = (1, 7, None, None, None, "b0", None, None, None, None, None, None, None)
    rows = booking_history(spark.createDataFrame([booking, booking], BOOKINGS),
                           spark.createDataFrame(changes * 2, BOOKING_CHANGES)).orderBy("version").collect()
    spans = [(r["version"], r["valid_from"], r["valid_to"], r["status"]) for r in rows]
    assert spans[:3] == [(1, None, _at(1), "b0"), (2, _at(1), _at(2), "b"), (3, _at(3, 2), _at(5), "b")]
    assert spans[3:] == [(4 + d, _at(5 + d), _at(6 + d) if d < 39 else None, "cd"[d % 2]) for d in range(40)]
