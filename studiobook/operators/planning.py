"""Planning figures: sessions that run at once, and expected bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.functions import month_start
from studiobook.sources.tables import distinct_bookings


def studio_occupancy(bookings: DataFrame, packages: DataFrame) -> DataFrame:
    """Stretches of time in which the same number of sessions runs, at least one.

    A session lasts as long as its package says; cancelled ones don't take place.
    Starts and ends are added up per instant before the shuffle.  Running sums stay
    within a day, and only one row a day is put in order over all days.
    """
    lengths = packages.where("duration_minutes > 0").select("package_id", "duration_minutes")
    sessions = distinct_bookings(bookings.select("booking_id", "package_id", "session_at", "status")).where(
        F.lower(F.trim("status")) != "cancelled").join(lengths, "package_id")
    end = F.col("session_at") + F.make_dt_interval(mins=F.col("duration_minutes"))
    steps = (sessions.select(F.explode(F.array(
        F.struct(F.col("session_at").alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("e"))
             .groupBy("e.at").agg(F.sum("e.change").alias("change")).where("change <> 0")
             .withColumn("day", F.to_date("at")))
    all_days = Window.orderBy("day")
    days = steps.groupBy("day").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        "day", F.coalesce(F.sum("total").over(all_days.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("before"), F.lead("first").over(all_days).alias("next_day_at"))
    in_day = Window.partitionBy("day").orderBy("at")
    running = steps.select("day", "at", F.sum("change").over(in_day).alias("so_far"),
                           F.lead("at").over(in_day).alias("next_at"))
    return (running.join(days, "day")
            .select(F.col("at").alias("from_at"), F.coalesce("next_at", "next_day_at").alias("to_at"),
                    (F.col("before") + F.col("so_far")).alias("n_sessions"))
            .where("n_sessions > 0"))


def monthly_bookings(bookings: DataFrame, packages: DataFrame) -> DataFrame:
    """Bookings of each catalogue package per session month."""
    return (distinct_bookings(bookings.select("booking_id", "package_id", "session_at"))
            .groupBy("package_id", month_start("session_at").alias("month")).agg(F.count("*").alias("n"))
            .join(packages.select("package_id"), "package_id", "left_semi"))


def forecast_months(monthly: DataFrame, packages: DataFrame, start, months: int = 6) -> DataFrame:
    """Expected bookings of every package in ``months`` months from ``start`` on.

    Only months before ``start`` are used.  All packages together are expected to
    repeat the same month a year earlier, grown as the last twelve months grew over
    the twelve before.  A package gets its share of the last twelve months, which
    varies far less than its number in a single month.
    """
    first = F.lit(start).cast("date")
    ago = F.months_between(first, "month").cast("int")
    known = monthly.where(F.col("month") < first).withColumn("ago", ago).where("ago <= 24")
    year = known.where("ago <= 12")
    whole = known.agg(F.coalesce(F.sum(F.when(F.col("ago") <= 12, F.col("n"))), F.lit(0)).alias("year"),
                      F.sum(F.when(F.col("ago") > 12, F.col("n"))).alias("year_before"))
    growth = F.least(F.greatest(F.coalesce(F.try_divide("year", "year_before"), F.lit(1.0)), F.lit(0.5)),
                     F.lit(2.0))
    season = year.groupBy(F.add_months("month", 12).alias("month")).agg(F.sum("n").alias("season"))
    shares = year.groupBy("package_id").agg(F.sum("n").alias("own"))
    ahead = F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("INTERVAL 1 MONTH")))
    return (packages.select("package_id", ahead.alias("month"))
            .join(season, "month", "left").join(shares, "package_id", "left").crossJoin(F.broadcast(whole))
            .select("package_id", "month", F.coalesce(
                F.coalesce("season", F.lit(0)) * growth * F.try_divide("own", "year"), F.lit(0.0))
                .cast("double").alias("forecast")))


def forecast_bookings(bookings: DataFrame, packages: DataFrame, tested_from, forecast_from) -> DataFrame:
    """Six months of forecasts from ``forecast_from``, and six of a backtest with actual numbers."""
    monthly = monthly_bookings(bookings, packages).cache()
    past = forecast_months(monthly, packages, tested_from).join(monthly, ["package_id", "month"], "left").select(
        "package_id", "month", F.lit("backtest").alias("kind"), "forecast",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
    future = forecast_months(monthly, packages, forecast_from).select(
        "package_id", "month", F.lit("forecast").alias("kind"), "forecast",
        F.lit(None).cast("bigint").alias("actual"))
    return past.unionByName(future)
