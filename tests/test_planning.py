"""Occupancy laws, and forecasts against repeating last year."""

from pyspark.sql import functions as F

from studiobook.operators import planning
from studiobook.plans.common import Tables


def test_occupied_time_adds_up_to_the_sessions(spark, small_root):
    t = Tables(spark, small_root)
    rows = planning.studio_occupancy(t.bookings, t.packages).orderBy("from_at").collect()
    for a, b in zip(rows, rows[1:]):
        assert a["to_at"] < b["from_at"] or a["to_at"] == b["from_at"] and a["n_sessions"] != b["n_sessions"]
    minutes = sum((r["to_at"] - r["from_at"]).total_seconds() * r["n_sessions"] for r in rows) / 60
    sessions = t.bookings.select("booking_id", "package_id", "status").distinct().where(
        "lower(trim(status)) <> 'cancelled'").join(t.packages, "package_id")
    assert minutes == sessions.agg(F.sum("duration_minutes")).first()[0]


def test_forecast_beats_repeating_last_year_and_never_looks_ahead(spark, small_root):
    t = Tables(spark, small_root)
    found = planning.forecast_bookings(t.bookings, t.packages, "2025-07-01", "2026-01-01").cache()
    assert found.count() == 12 * t.packages.count()
    assert found.where("forecast IS NULL OR forecast < 0 OR (kind = 'backtest') = (actual IS NULL)").isEmpty()
    monthly = planning.monthly_bookings(t.bookings, t.packages)
    last_year = monthly.select("package_id", F.add_months("month", 12).alias("month"), F.col("n").alias("naive"))
    miss = found.where("kind = 'backtest'").join(last_year, ["package_id", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("ours"),
        F.sum(F.abs(F.coalesce("naive", F.lit(0)) - F.col("actual"))).alias("naive")).first()
    assert miss["ours"] < miss["naive"]
    early = t.bookings.where("session_at < TIMESTAMP_NTZ '2025-07-01'")
    again = planning.forecast_bookings(early, t.packages, "2025-07-01", "2026-01-01")
    same = ["package_id", "month", "forecast"]
    assert found.where("kind = 'backtest'").select(*same).exceptAll(again.select(*same)).isEmpty()
