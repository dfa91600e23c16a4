"""A larger booking table is dealt to more tasks, so that none has to hold more rows."""

import datetime as dt

import pytest

from studiobook.operators.changes import apply_changes
from studiobook.operators.history import booking_history
from studiobook.plans.changes import touched_months
from studiobook.plans.loading import as_loaded_bookings, recover_rows
from studiobook.plans.nightly import trace_values
from studiobook.schemas import BOOKING_CHANGES, BOOKING_STATE, LOADED_BOOKINGS, TYPED_SHEET_ROWS
from studiobook.sources import tables

AT = dt.datetime(2025, 3, 1)


@pytest.fixture
def bookings(spark, monkeypatch):
    """Made-up bookings for eleven tasks; the session's shuffles have four."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    return spark.createDataFrame([(i, 1, "P1", AT, "ok", None, None) for i in range(100)], BOOKING_STATE)


@pytest.fixture
def changes(spark):
    return spark.createDataFrame([(1, 5, "update", AT, AT, None, None, None, "done", None, "api")],
                                 BOOKING_CHANGES)


def _dealt(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_copies_are_removed_in_more_tasks(bookings, capsys):
    loaded = as_loaded_bookings(bookings.unionByName(bookings.limit(5)))
    assert ", 11), REPARTITION_BY_NUM" in _dealt(loaded, capsys)
    assert loaded.count() == 100


def test_changes_are_applied_in_more_tasks(bookings, changes, capsys):
    after = apply_changes(bookings, changes)
    assert ", 11), REPARTITION_BY_NUM" in _dealt(after, capsys)
    assert {r["booking_id"] for r in after.where("status = 'done'").collect()} == {5}
    assert ", 11), REPARTITION_BY_NUM" in _dealt(touched_months(bookings, bookings, changes), capsys)


def test_values_are_traced_in_more_tasks(spark, bookings, changes, capsys):
    loaded = tables.conform(bookings, LOADED_BOOKINGS)
    traced = trace_values(loaded, spark.createDataFrame([], TYPED_SHEET_ROWS), changes)
    plan = _dealt(traced, capsys)
    assert ", 11), REPARTITION_BY_NUM" in plan
    # The join comes before the rows per field: in the printed plan, below them.
    assert plan.index("Generate explode") < plan.index("Join")
    assert traced.count() == 500 and traced.where("source = 'app'").count() == 1


def test_history_is_replayed_in_more_tasks(spark, bookings, changes, capsys):
    many = changes.crossJoin(spark.range(30)).withColumn("booking_id", changes["booking_id"] + 0) \
        .withColumn("change_id", tables.F.col("id")).drop("id")
    history = booking_history(bookings, many)
    assert "day#" in "".join(x for x in _dealt(history, capsys).splitlines()
                             if ", 13), REPARTITION_BY_NUM" in x)
    assert history.count() == 101


def test_lost_rows_are_matched_in_more_tasks(spark, bookings, capsys):
    """Customer 1 has more bookings than a task should hold, customer 2 has one and shares the email."""
    loaded = tables.conform(bookings.withColumn("customer_id", tables.F.expr("if(booking_id = 7, 2, 1)"))
                            .withColumn("booking_date", tables.F.expr("date'2025-01-01' + cast(booking_id / 2 as int)")),
                            LOADED_BOOKINGS)
    customers = spark.createDataFrame([(1, "a@b.co"), (1, "a@b.co"), (2, " A@b.co"), (3, None)],
                                      "customer_id long, email string")
    # Made-up sheet rows; the first comes twice.
    days = [dt.date(2025, 1, 4), dt.date(2025, 1, 4), dt.date(2024, 1, 1)]
    typed = spark.createDataFrame(
        [("x", max(i, 1), "a@b.co", day, ["missing_ref"], False) for i, day in enumerate(days)],
        "source_file string, source_row long, email string, booking_date date, reasons array<string>, valid boolean")
    found = recover_rows(typed, loaded, customers)
    assert ", 11), REPARTITION_BY_NUM" in _dealt(found, capsys)
    assert sorted((r["source_row"], r["n_candidates"], r["outcome"]) for r in found.collect()) == [
        (1, 2, "ambiguous"), (2, 0, "new")]
