"""Rules that the jobs rely on, checked over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studiobook.functions import normalise_email

#: Every check with its table, in the order of the report.
CHECKS = (
    ("repeated_booking", "bookings"), ("unknown_customer", "bookings"), ("missing_package", "bookings"),
    ("unknown_package", "bookings"), ("missing_total", "bookings"), ("negative_total", "bookings"),
    ("created_after_session", "bookings"), ("unknown_booking", "booking_addon_lines"),
    ("unknown_addon", "booking_addon_lines"), ("bad_quantity", "booking_addon_lines"),
    ("no_contact", "customers"), ("shared_email", "customers"))


def _known(ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    return ids.select(id_col).where(F.col(id_col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _failed(table: str, rules: dict[str, Column]) -> list[Column]:
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return [F.lit(table).alias("table_name"), broken.alias("failed")]


def check_bookings(bookings: DataFrame, customers: DataFrame, packages: DataFrame) -> DataFrame:
    """Each booking once, with its number of rows and the rules it breaks."""
    rows = (bookings.groupBy("booking_id", "customer_id", "package_id", "total", "created_at", "session_at")
            .agg(F.count("*").alias("n_rows"))
            .join(_known(customers, "customer_id", "has_customer"), "customer_id", "left")
            .join(_known(packages, "package_id", "has_package"), "package_id", "left"))
    return rows.select(*_failed("bookings", {
        "repeated_booking": F.col("n_rows") > 1,
        "unknown_customer": F.col("has_customer").isNull(),
        "missing_package": F.col("package_id").isNull(),
        "unknown_package": F.col("package_id").isNotNull() & F.col("has_package").isNull(),
        "missing_total": F.col("total").isNull(),
        "negative_total": F.col("total") < 0,
        "created_after_session": F.col("created_at") > F.col("session_at"),
    }), F.col("booking_id").cast("string").alias("key"), "n_rows")


def check_lines(lines: DataFrame, bookings: DataFrame, addons: DataFrame) -> DataFrame:
    """Each add-on line once, with the rules it breaks."""
    rows = (lines.groupBy(*lines.columns).agg(F.count("*").alias("n_rows"))
            .join(_known(bookings, "booking_id", "has_booking"), "booking_id", "left")
            .join(_known(addons, "addon_id", "has_addon"), "addon_id", "left"))
    return rows.select(*_failed("booking_addon_lines", {
        "unknown_booking": F.col("has_booking").isNull(),
        "unknown_addon": F.col("has_addon").isNull(),
        "bad_quantity": F.col("quantity") < 1,
    }), F.concat_ws("/", "booking_id", "addon_id", "added_at").alias("key"), "n_rows")


def check_customers(customers: DataFrame) -> DataFrame:
    """Each account once, with the rules it breaks."""
    rows = customers.select("customer_id", "email", "phone").groupBy("customer_id", "email", "phone").agg(
        F.count("*").alias("n_rows")).withColumn("same_email", normalise_email("email"))
    shared = (rows.where("same_email IS NOT NULL").groupBy("same_email").agg(F.count("*").alias("holders"))
              .where("holders > 1"))
    return rows.join(shared, "same_email", "left").select(*_failed("customers", {
        "no_contact": F.col("email").isNull() & F.col("phone").isNull(),
        "shared_email": F.col("holders").isNotNull(),
    }), F.col("customer_id").cast("string").alias("key"), "n_rows")


def offenders(checked: DataFrame) -> DataFrame:
    """The keys of failing rows, one row per broken rule.  ``n_rows`` counts a key's copies."""
    return checked.select(F.explode("failed").alias("check_name"), "table_name", "key", "n_rows")


def count_checks(checked: DataFrame) -> DataFrame:
    """Rows checked and failed per rule, zero counts included.

    Copies count once, but for ``repeated_booking``, which fails all but one of them.
    """
    spark = checked.sparkSession
    totals = checked.groupBy("table_name").agg(F.count("*").alias("once"), F.sum("n_rows").alias("all"))
    broken = offenders(checked).groupBy("check_name").agg(
        F.count("*").alias("keys"), F.sum(F.col("n_rows") - 1).alias("extra"))
    repeated = F.col("check_name") == "repeated_booking"
    return (spark.createDataFrame(list(CHECKS), "check_name string, table_name string")
            .join(totals, "table_name", "left").join(broken, "check_name", "left")
            .select("check_name", "table_name",
                    F.coalesce(F.when(repeated, F.col("all")).otherwise(F.col("once")), F.lit(0))
                    .cast("bigint").alias("n_checked"),
                    F.coalesce(F.when(repeated, F.col("extra")).otherwise(F.col("keys")), F.lit(0))
                    .cast("bigint").alias("n_failed")))
