"""Joins that attach customers, packages, months and names to bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.functions import month_start, session_date
from studiobook.schemas import MONEY_SUM
from studiobook.sources.tables import distinct_bookings


def lines_per_booking(lines: DataFrame) -> DataFrame:
    """Add-on lines summed per (booking_id, addon_id), exact repeats once.

    ``quantity`` is the sum; ``amount`` the sum of non-null amounts, null when
    none was recorded.  Each task first collects the distinct lines of each
    (booking, add-on) it holds, so copies collapse before the shuffle, however
    many there are; the sums then run over the few distinct lines.
    """
    line = F.struct("quantity", "amount", "added_at")
    priced = F.filter("_lines", lambda x: x["amount"].isNotNull())
    return (lines.groupBy("booking_id", "addon_id")
            .agg(F.collect_set(line).alias("_lines"))
            .select("booking_id", "addon_id",
                    F.aggregate("_lines", F.lit(0).cast("bigint"),
                                lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)))
                    .alias("quantity"),
                    F.when(F.size(priced) > 0,
                           F.aggregate(priced, F.lit(0).cast(MONEY_SUM),
                                       lambda acc, x: (acc + x["amount"]).cast(MONEY_SUM)))
                    .alias("amount")))


def booking_months(bookings: DataFrame) -> DataFrame:
    """One row per booking with its customer, package and session month."""
    return distinct_bookings(
        bookings.select("booking_id", "customer_id", "package_id", "session_at", "total")
    ).withColumn("month", month_start("session_at"))


def booking_addon_details(lines: DataFrame, bookings: DataFrame,
                          addons: DataFrame) -> DataFrame:
    """Each booking's summed add-on line with its customer, package, month and name.

    Lines of unknown bookings or of add-ons missing from the catalogue drop out.
    """
    b = booking_months(bookings).select("booking_id", "customer_id", "package_id", "month")
    names = addons.select("addon_id", F.col("name").alias("addon_name"))
    return (lines_per_booking(lines).join(b, "booking_id").join(names, "addon_id")
            .select("booking_id", "addon_id", "customer_id", "package_id", "month",
                    "addon_name", "quantity", "amount"))


def merge_bookings(bookings: DataFrame, customers: DataFrame, packages: DataFrame,
                   lines: DataFrame, addons: DataFrame) -> DataFrame:
    """The shared denormalised table: one row per booking and summed add-on line.

    A booking without lines keeps one row with null add-on fields, and no
    booking is lost to an unmatched customer, package or add-on.  ``total``
    repeats on every add-on row, so booking money must be summed from the
    booking table, not from this one.
    """
    b = distinct_bookings(bookings.select("booking_id", "customer_id", "package_id",
                                          "session_at", "total"))
    cust = customers.select("customer_id", F.col("full_name").alias("customer_name"),
                            "email")
    pkgs = packages.select("package_id", F.col("name").alias("package_name"))
    names = addons.select("addon_id", F.col("name").alias("addon_name"))
    with_lines = b.join(lines_per_booking(lines), "booking_id", "left")
    return (with_lines.join(cust, "customer_id", "left")
            .join(pkgs, "package_id", "left")
            .join(names, "addon_id", "left")
            .select("booking_id", "customer_id", "customer_name", "email", "package_id",
                    "package_name", session_date("session_at").alias("booking_date"),
                    month_start("session_at").alias("month"), "total", "addon_id",
                    "addon_name", "quantity", "amount"))
