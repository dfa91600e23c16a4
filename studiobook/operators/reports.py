"""Reporting queries behind the customer list, package list and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.functions import month_start, session_date
from studiobook.operators.details import booking_months, lines_per_booking
from studiobook.operators.ordering import running_totals
from studiobook.schemas import MONEY_SUM
from studiobook.sources.tables import distinct_bookings


def search_customers(customers: DataFrame, text: str, limit: int = 50,
                     offset: int = 0) -> DataFrame:
    """Case-insensitive search on name or email, sorted and paged.

    Order: trimmed lower-case name (nulls last), then customer_id.  Only the
    first ``offset + limit`` matches are sorted in full (a distributed top-k);
    positions are numbered over those few rows.
    """
    needle = text.lower()
    hit = (F.lower("full_name").contains(needle) | F.lower("email").contains(needle))
    order = [F.lower(F.trim("full_name")).asc_nulls_last(), F.col("customer_id")]
    top = (customers.where(F.coalesce(hit, F.lit(False)))
           .select("customer_id", "full_name", "email")
           .orderBy(*order).limit(offset + limit))
    pos = F.row_number().over(Window.orderBy(*order))
    return (top.withColumn("position", pos.cast("int"))
            .where(F.col("position") > offset)
            .select("customer_id", "full_name", "email", "position"))


def customer_history(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each customer's bookings in (session_at, booking_id) order with running spend.

    A customer without bookings gets one row with seq 0.  Numbering runs per
    (customer, day) slice and is offset by the earlier days, so a customer
    holding a large share of all bookings does not land in one task.  Copies
    are removed first by an aggregation that combines them map-side.
    """
    b = (distinct_bookings(bookings.select("booking_id", "customer_id", "session_at",
                                           "package_id", "total"))
         .withColumn("_day", session_date("session_at")))
    numbered, _ = running_totals(
        b, "customer_id", "_day", ["session_at", "booking_id"],
        {"running_spend": F.coalesce(F.col("total"), F.lit(0).cast("decimal(18,2)"))},
        groups=customers.select("customer_id"))
    booked = numbered.select("customer_id", "booking_id", "session_at", "package_id",
                             "total", "seq",
                             F.col("running_spend").cast(MONEY_SUM).alias("running_spend"))
    # Who has booked follows from the ids alone, copies included.
    idle = (customers.select("customer_id")
            .join(bookings.select("customer_id").distinct(), "customer_id", "left_anti")
            .select("customer_id", F.lit(None).cast("bigint").alias("booking_id"),
                    F.lit(None).cast("timestamp_ntz").alias("session_at"),
                    F.lit(None).cast("string").alias("package_id"),
                    F.lit(None).cast("decimal(18,2)").alias("total"),
                    F.lit(0).alias("seq"),
                    F.lit(0).cast(MONEY_SUM).alias("running_spend")))
    return booked.unionByName(idle)


def package_catalog(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every catalogue package with booking count, revenue and last session."""
    stats = (distinct_bookings(bookings.select("booking_id", "package_id", "session_at",
                                               "total"))
             .where(F.col("package_id").isNotNull())
             .groupBy("package_id")
             .agg(F.count("*").alias("n_bookings"),
                  F.sum("total").alias("revenue"),
                  F.max("session_at").alias("last_session_at")))
    return (packages.select("package_id", "name", "is_active")
            .join(stats, "package_id", "left")
            .select("package_id", "name", "is_active",
                    F.coalesce("n_bookings", F.lit(0)).cast("bigint").alias("n_bookings"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                    "last_session_at"))


def dashboard_summary(bookings: DataFrame, start: str, end: str) -> DataFrame:
    """Bookings, distinct customers and revenue per month in [start, end), plus a total.

    One rollup over month: the grand-total row counts each customer once.
    """
    d = session_date("session_at")
    b = (distinct_bookings(bookings.select("booking_id", "customer_id", "session_at",
                                           "total"))
         .where((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))
         .withColumn("month", month_start("session_at")))
    return (b.rollup("month")
            .agg(F.count("*").alias("n_bookings"),
                 F.count_distinct("customer_id").alias("n_customers"),
                 F.sum("total").cast(MONEY_SUM).alias("revenue"),
                 F.grouping("month").alias("_g"))
            .select("month", (F.col("_g") == 1).alias("is_total"), "n_bookings",
                    "n_customers", "revenue"))


def status_breakdown(bookings: DataFrame) -> DataFrame:
    """Bookings and revenue per month and trimmed, lower-cased status."""
    b = distinct_bookings(bookings.select("booking_id", "session_at", "status", "total"))
    return (b.groupBy(month_start("session_at").alias("month"),
                      F.lower(F.trim("status")).alias("status"))
            .agg(F.count("*").alias("n_bookings"),
                 F.sum("total").cast(MONEY_SUM).alias("revenue")))


def customer_spend_summary(customers: DataFrame, bookings: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """All-time bookings, spend, first and last session, packages and add-ons."""
    qty = (lines_per_booking(lines).groupBy("booking_id")
           .agg(F.sum("quantity").alias("_qty")))
    b = booking_months(bookings).join(qty, "booking_id", "left")
    stats = b.groupBy("customer_id").agg(
        F.count("*").alias("n_bookings"),
        F.sum("total").alias("total_spend"),
        F.min("session_at").alias("first_session_at"),
        F.max("session_at").alias("last_session_at"),
        F.count_distinct("package_id").alias("n_packages"),
        F.sum("_qty").alias("addon_quantity"))
    zero = F.lit(0)
    return (customers.select("customer_id").join(stats, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n_bookings", zero).cast("bigint").alias("n_bookings"),
                    F.coalesce("total_spend", zero).cast(MONEY_SUM).alias("total_spend"),
                    "first_session_at", "last_session_at",
                    F.coalesce("n_packages", zero).cast("bigint").alias("n_packages"),
                    F.coalesce("addon_quantity", zero).cast("bigint")
                    .alias("addon_quantity")))


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Share of each first-booking cohort active in each later month."""
    active = (booking_months(bookings).select("customer_id", "month").distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count("*").alias("n_active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "n_active", "cohort_size",
                    (F.col("n_active") / F.col("cohort_size")).alias("retention")))


def approx_distinct_customers_by_month(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month.

    No de-duplication or shuffle of raw rows: each task keeps a small sketch
    per month and only sketches are merged.
    """
    return (bookings.groupBy(month_start("session_at").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("n_customers_est")))


def approx_total_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of booking totals per package.

    The values are actual totals (Greenwald-Khanna summaries), with a rank
    error of about 1 / ``accuracy``.
    """
    b = (distinct_bookings(bookings.select("booking_id", "package_id", "total"))
         .where(F.col("package_id").isNotNull() & F.col("total").isNotNull()))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (b.groupBy("package_id")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("package_id", "n",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def lead_time_by_channel(bookings: DataFrame) -> DataFrame:
    """Per session month and channel: bookings and days booked ahead (created to session)."""
    b = distinct_bookings(bookings.select("booking_id", "channel", "session_at", "created_at"))
    lead = F.datediff(session_date("session_at"), session_date("created_at"))
    return (b.groupBy(month_start("session_at").alias("month"), "channel")
            .agg(F.count("*").alias("n_bookings"),
                 F.avg(lead).cast("double").alias("mean_lead_days"),
                 F.max(lead).cast("int").alias("max_lead_days"),
                 (F.count_if(lead == 0) / F.count("*")).cast("double")
                 .alias("same_day_share")))


def outcome_rates_by_package(bookings: DataFrame) -> DataFrame:
    """Per month and package: bookings, cancellations and no-shows, with their rates."""
    b = distinct_bookings(bookings.select("booking_id", "package_id", "session_at", "status"))
    status = F.lower(F.trim("status"))
    return (b.where(F.col("package_id").isNotNull())
            .groupBy(month_start("session_at").alias("month"), "package_id")
            .agg(F.count("*").alias("n_bookings"),
                 F.count_if(status == "cancelled").alias("n_cancelled"),
                 F.count_if(status == "no_show").alias("n_no_show"))
            .withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_bookings"))
            .withColumn("no_show_rate", F.col("n_no_show") / F.col("n_bookings")))


def branch_of(source_file) -> F.Column:
    """The branch folder of an export path such as ``exports/<branch>/bookings_2024_01.xlsx``."""
    return F.nullif(F.regexp_extract(source_file, r"^exports/([^/]+)/", 1), F.lit(""))


def branch_monthly_revenue(staged: DataFrame) -> DataFrame:
    """Per branch and booking month: staged sheet bookings and their revenue."""
    return (staged.groupBy(branch_of(F.col("source_file")).alias("branch"),
                           F.trunc("booking_date", "month").alias("month"))
            .agg(F.count("*").alias("n_bookings"),
                 F.sum("total").cast(MONEY_SUM).alias("revenue")))


def addon_revenue_share(bookings: DataFrame, lines: DataFrame, addons: DataFrame) -> DataFrame:
    """Per session month and package: booking revenue, add-on revenue and the add-on share.

    Add-on revenue counts the priced lines of catalogued add-ons, exact repeated
    lines once.  The lines are folded per booking in one shuffle by booking_id
    (copies collapse map-side in the partial set), which is the partitioning the
    distinct bookings already have, so the join adds no exchange; the final
    group by month and package aggregates partially before its small shuffle.
    ``addon_share`` is null where the group's booking revenue is not positive.
    """
    line = F.struct("addon_id", "quantity", "amount", "added_at")
    priced = F.filter("_lines", lambda x: x["amount"].isNotNull())
    per_booking = (lines.join(addons.select("addon_id"), "addon_id", "left_semi")
                   .groupBy("booking_id")
                   .agg(F.collect_set(line).alias("_lines"))
                   .select("booking_id",
                           F.aggregate(priced, F.lit(0).cast(MONEY_SUM),
                                       lambda acc, x: (acc + x["amount"]).cast(MONEY_SUM))
                           .alias("addon_amount")))
    b = distinct_bookings(bookings.select("booking_id", "package_id", "session_at", "total")
                          .where(F.col("package_id").isNotNull()))
    booking_revenue = F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM)
    addon_revenue = F.coalesce(F.sum("addon_amount"), F.lit(0)).cast(MONEY_SUM)
    return (b.join(per_booking, "booking_id", "left")
            .groupBy(month_start("session_at").alias("month"), "package_id")
            .agg(F.count("*").alias("n_bookings"),
                 F.count("addon_amount").alias("n_with_addons"),
                 booking_revenue.alias("booking_revenue"),
                 addon_revenue.alias("addon_revenue"))
            .withColumn("addon_share",
                        F.when(F.col("booking_revenue") > 0,
                               F.col("addon_revenue").cast("double")
                               / F.col("booking_revenue").cast("double"))))


def repeat_package_rate(bookings: DataFrame) -> DataFrame:
    """Per package: how often a customer's next booking keeps the same package.

    A transition is a booking and the same customer's next booking in
    (session_at, booking_id) order; only transitions where both packages are
    known count.  Bookings are numbered per customer by (customer, day) slices,
    so a customer holding a large share of all bookings spreads over many
    tasks.  Each numbered booking is then emitted twice, as the current booking
    at its seq and as the following one at seq - 1, and a single group by the
    unique key (customer_id, seq) pairs them: one shuffle, the numbering
    computed once, and never a window over a whole customer.
    """
    b = (distinct_bookings(bookings.select("booking_id", "customer_id", "session_at",
                                           "package_id"))
         .where(F.col("session_at").isNotNull())
         .withColumn("_day", session_date("session_at")))
    numbered, _ = running_totals(b, "customer_id", "_day", ["session_at", "booking_id"], {})
    pkg = F.col("package_id")
    none = F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.col("seq").alias("k"), pkg.alias("cur"), none.alias("nxt")),
        F.struct((F.col("seq") - 1).alias("k"), none.alias("cur"), pkg.alias("nxt")))
    pairs = (numbered.where(pkg.isNotNull())
             .select("customer_id", F.inline(sides))
             .groupBy("customer_id", "k")
             .agg(F.max("cur").alias("package_id"), F.max("nxt").alias("_next"))
             .where(F.col("package_id").isNotNull() & F.col("_next").isNotNull()))
    return (pairs
            .groupBy("package_id")
            .agg(F.count("*").alias("n_followed"),
                 F.count_if(F.col("_next") == F.col("package_id")).alias("n_kept"))
            .withColumn("keep_rate", F.col("n_kept") / F.col("n_followed")))
