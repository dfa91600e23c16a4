"""Monthly popularity artifacts that feed recommendations and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.operators.details import booking_months, lines_per_booking
from studiobook.schemas import MONEY_SUM


def month_package_popularity(bookings: DataFrame) -> DataFrame:
    """Per month and non-null package: bookings, revenue and share of the month.

    Every status counts and retired package ids are kept.  The share window
    runs over the aggregated rows (months x packages), never over bookings.
    """
    agg = (booking_months(bookings).where(F.col("package_id").isNotNull())
           .groupBy("month", "package_id")
           .agg(F.count("*").alias("n_bookings"),
                F.sum("total").cast(MONEY_SUM).alias("revenue")))
    month_total = F.sum("n_bookings").over(Window.partitionBy("month"))
    return agg.withColumn("share", F.col("n_bookings") / month_total)


def month_addon_popularity(details: DataFrame) -> DataFrame:
    """Per month and add-on: distinct bookings, quantity and revenue."""
    return (details.groupBy("month", "addon_id")
            .agg(F.count("*").alias("n_bookings"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("amount").cast(MONEY_SUM).alias("revenue")))


def month_package_addon_cooccurrence(details: DataFrame,
                                     package_popularity: DataFrame) -> DataFrame:
    """Per month, package and add-on: bookings with both, and the attach rate.

    The denominator is the package's bookings in that month, taken from the
    given popularity table so stored artifacts agree with each other.
    """
    pairs = (details.where(F.col("package_id").isNotNull())
             .groupBy("month", "package_id", "addon_id")
             .agg(F.count("*").alias("n_bookings")))
    denom = package_popularity.select("month", "package_id",
                                      F.col("n_bookings").alias("_n"))
    return (pairs.join(denom, ["month", "package_id"])
            .select("month", "package_id", "addon_id", "n_bookings",
                    (F.col("n_bookings") / F.col("_n")).alias("attach_rate")))


def user_monthly_summary(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer and month: bookings, distinct packages, add-on quantity, spend.

    Add-on quantity counts every line on the customer's bookings, unknown
    add-on ids included; spend is booking totals only.
    """
    qty = (lines_per_booking(lines).groupBy("booking_id")
           .agg(F.sum("quantity").alias("_qty")))
    b = booking_months(bookings).join(qty, "booking_id", "left")
    return (b.groupBy("customer_id", "month")
            .agg(F.count("*").alias("n_bookings"),
                 F.count_distinct("package_id").alias("n_packages"),
                 F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("addon_quantity"),
                 F.sum("total").cast(MONEY_SUM).alias("spend")))


def top_k_by_month(popularity: DataFrame, item_col: str = "package_id",
                   k: int = 3) -> DataFrame:
    """At most ``k`` items per month by n_bookings, ties by the item id."""
    w = Window.partitionBy("month").orderBy(F.desc("n_bookings"), F.col(item_col))
    return (popularity.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), item_col,
                    "n_bookings"))
