"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from studiobook.functions import (
    clean_text, parse_booking_ref, parse_money, parse_sheet_date, phone_digits,
)
from studiobook.functions.hashing import seeded_hash, seeded_hash_value


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_seeded_hash_check_value(spark):
    assert seeded_hash_value("split", 1, "Brand#2") == 3769537972
    df = spark.createDataFrame([(1, "Brand#2")], "c long, p string")
    assert df.select(seeded_hash("split", "c", "p")).first()[0] == 3769537972


def test_clean_text_tokens_and_spaces(spark):
    values = ["  a \t b\n c ", "N/A", "tbd", " - ", "", None, "None at all", "Ñandú  x"]
    assert _one_col(spark, values, clean_text) == [
        "a b c", None, None, None, None, None, "None at all", "Ñandú x"]


def test_clean_text_is_idempotent(spark):
    values = ["  x  y ", "NULL", "\r\nz\t", "ok"]
    once = _one_col(spark, values, clean_text)
    twice = _one_col(spark, once, clean_text)
    assert once == twice


def test_booking_ref_layouts(spark):
    values = ["BK-123", "bk-00123", "123", "TBD", "BK-", "BK-12a", "1234567890123456789",
              "123456789012345678", None]
    assert _one_col(spark, values, parse_booking_ref) == [
        123, 123, 123, None, None, None, None, 123456789012345678, None]


def test_sheet_date_layouts(spark):
    values = ["2024-02-29", "2023-02-29", "2024-03-01 10:30:00", "12/31/2024", "31/12/2024",
              "05-jan-2024", "05-JAN-2024", "45123", "123", "1234567", "n/a", None]
    got = _one_col(spark, values, parse_sheet_date)
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 3, 1), dt.date(2024, 12, 31),
                   None, dt.date(2024, 1, 5), dt.date(2024, 1, 5),
                   dt.date(1899, 12, 30) + dt.timedelta(days=45123), None, None, None, None]


def test_money_layouts(spark):
    values = ["1250.00", "$1,250.00", "1,250", "PHP 1,250.00", "php1250.5", "$-99.00",
              "-20", "FREE", "see notes", "1.234", "", None]
    assert _one_col(spark, values, parse_money) == [
        Decimal("1250.00"), Decimal("1250.00"), Decimal("1250.00"), Decimal("1250.00"),
        Decimal("1250.50"), Decimal("-99.00"), Decimal("-20.00"), None, None, None, None,
        None]


def test_phone_digits(spark):
    assert _one_col(spark, ["(555) 673 778160", "+555 662320511", None], phone_digits) == [
        "555673778160", "555662320511", None]


def test_cluster_settings_scale_with_input():
    from studiobook.session import cluster_settings
    small = cluster_settings(100)
    big = cluster_settings(8000, input_bytes=100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 400
    assert int(big["spark.sql.shuffle.partitions"]) > 400_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
