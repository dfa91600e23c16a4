"""Sheet layout handling: header mapping, old batch layouts, validation, identities."""

import hashlib

import pytest
from pyspark.sql import functions as F

from studiobook.operators.sheet import (
    batch_counts, conform_batch, dedupe_latest, header_key, map_columns, split_valid,
    validate_rows,
)
from studiobook.plans.loading import typed_rows
from studiobook.schemas import SHEET_COLUMNS, SHEET_ROWS


def test_header_key():
    assert header_key("  Booking-Ref ") == "booking_ref"
    assert header_key("CUSTOMER NAME") == "customer_name"
    assert header_key("Unnamed: 13") == "unnamed:_13"


def test_map_columns_renames_drops_and_fills(spark):
    df = spark.createDataFrame([("f", 2, "BK-1", "a@b.co", "2024-01-01", "10", "x")],
                               "source_file string, source_row long, ` Booking Ref` string, "
                               "`EMAIL ` string, `booking-date` string, Total string, "
                               "`Unnamed: 13` string")
    out = map_columns(df)
    assert out.columns == list(SHEET_COLUMNS)
    r = out.first()
    assert (r["booking_ref"], r["email"], r["total"], r["phone"]) == ("BK-1", "a@b.co", "10", None)


def test_map_columns_names_missing_required(spark):
    df = spark.createDataFrame([("f", 2, "BK-1")], "source_file string, source_row long, "
                                                  "booking_ref string")
    with pytest.raises(ValueError, match="email, booking_date, total"):
        map_columns(df)


def test_conform_old_layout(spark):
    old = spark.createDataFrame([("f", "7", "BK-1", "2025-01-01"), ("f", "7.5", "BK-2", None)],
                                "source_file string, source_row string, booking_ref string, "
                                "updated_at string")
    out = conform_batch(old)
    assert out.schema == SHEET_ROWS
    assert [r["source_row"] for r in out.collect()] == [7, None]
    same = spark.createDataFrame([("f", 1) + (None,) * 10], SHEET_ROWS)
    assert conform_batch(same).collect() == same.collect()


def test_validation_reasons_and_counts(spark):
    def row(f, r, ref, email, date, total):
        return (f, r, ref, None, email, None, None, None, date, total, None, None)

    # Made-up sheet rows covering each rejection reason.
    rows = [row("a", 2, "BK-1", "x@y.co", "2024-01-01", "5"),
            row("a", 3, "TBD", "name at host", "n/a", "-3"),
            row("a", 4, "BK-1", "x@y.co", "2024-01-02", "0"),
            row("b", 2, "BK-1", "x@@y.co", "2024-01-02", "7"),
            row("b", 3, "2", None, "45000", "FREE"),
            row("b", 4, "2", "p q@r.co", "2024-01-02", "1"),
            row("b", 5, "BK-1", "x@y.co", "2024-01-02", "0")]
    checked = typed_rows(spark.createDataFrame(rows, SHEET_ROWS))
    reasons = {(r["source_file"], r["source_row"]): r["reasons"] for r in checked.collect()}
    assert reasons[("a", 3)] == ["missing_ref", "bad_email", "missing_date", "negative_total"]
    assert reasons[("b", 2)] == ["bad_email"]
    assert reasons[("b", 3)] == ["missing_email", "missing_total"]
    assert reasons[("b", 4)] == ["bad_email"]
    assert reasons[("a", 4)] == []
    valid, _ = split_valid(checked)
    latest = dedupe_latest(valid)
    assert [(r["source_file"], r["source_row"]) for r in latest.collect()] == [("b", 5)]
    counts = {r["source_file"]: tuple(r)[1:] for r in batch_counts(checked, latest).collect()}
    assert counts == {"a": (3, 1, 2, 0), "b": (4, 3, 0, 1)}
    assert checked.where(F.col("valid")).count() + checked.where(~F.col("valid")).count() == 7
    assert validate_rows(checked.drop("valid", "reasons")).count() == 7


def test_dimension_takes_the_smallest_accounts_name(spark):
    import datetime as dt
    from studiobook.operators.customers import build_customer_dimension
    from studiobook.schemas import CUSTOMERS, TYPED_SHEET_ROWS
    at = dt.datetime(2020, 1, 1)
    # Made-up accounts: two share an email in different case; the older has no name.
    customers = spark.createDataFrame(
        [(5, None, "Ann@X.co ", None, None, None, at), (9, "Ann  B", "ann@x.co", None, None,
                                                          None, at),
         (7, "  Cy   D ", "cy@x.co", None, None, None, at)], CUSTOMERS)
    staged = spark.createDataFrame(
        [("f1", 2, 1, None, "ann@x.co", None, None, None, None, None, None, None),
         ("f1", 3, 2, None, "cy@x.co", None, None, None, None, None, None, None),
         ("f2", 2, 3, "Cy New", "cy@x.co", None, None, None, None, None, None, None),
         ("f1", 4, 4, "Dee", "dee@x.co", None, None, None, None, None, None, None)],
        TYPED_SHEET_ROWS)
    dim = {r["email"]: r for r in build_customer_dimension(staged, customers).collect()}
    assert (dim["ann@x.co"]["customer_id"], dim["ann@x.co"]["name"]) == (5, None)
    assert (dim["cy@x.co"]["customer_id"], dim["cy@x.co"]["name"]) == (7, "Cy New")
    assert dim["dee@x.co"]["is_new"] and dim["dee@x.co"]["name"] == "Dee"
    expected = int(hashlib.md5(b"dee@x.co").hexdigest()[:15], 16)
    assert dim["dee@x.co"]["customer_id"] == expected
