"""Every version a booking ever had, from the stored table and the change feed.

Changes are replayed in slices of one booking and one day.  What a slice starts from
is the merged fold of all earlier ones, a running maximum over one row a slice, so
even a booking with a large share of all changes is replayed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.operators.changes import (
    FIELDS,
    FOLD_COLUMNS,
    booking_state,
    change_folds,
    folded_fields,
    is_present,
    stored_folds,
)
from studiobook.sources.tables import by_booking

SLICE = ("booking_id", "day")
BEFORE_ALL = "0001-01-01"


def _slice_starts(bookings: DataFrame, changes: DataFrame, rows: int) -> DataFrame:
    """Per booking and day with changes: the booking as it stood when the day began."""
    at = F.coalesce("anchor.changed_at", "last_update.changed_at")
    folds = change_folds(changes).withColumn("day", F.to_date(at)).unionByName(
        stored_folds(bookings).withColumn("day", F.lit(BEFORE_ALL).cast("date")))
    days = by_booking(folds.groupBy(*SLICE).agg(*[F.max(c).alias(c) for c in FOLD_COLUMNS]), rows)
    earlier = Window.partitionBy("booking_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = days.select(*SLICE, *[F.max(c).over(earlier).alias(c) for c in FOLD_COLUMNS])
    return carried.where(F.col("day") > F.lit(BEFORE_ALL).cast("date")).select(
        *SLICE, F.when(is_present(), "stored").otherwise("delete").alias("op"), *folded_fields())


def _turning_points(starts: DataFrame, changes: DataFrame, rows: int) -> DataFrame:
    """The instants at which a booking appeared, changed a value or went.

    Changes of one instant are one step, of which only the outcome counts.
    """
    events = starts.select(*SLICE, F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                           F.lit(None).cast("bigint").alias("change_id"), "op", *FIELDS).unionByName(
        changes.select("booking_id", F.to_date("changed_at").alias("day"), "changed_at", "change_id",
                       F.lower(F.trim("op")).alias("op"), *FIELDS))
    events = by_booking(events, rows, "day")
    order = [F.col("changed_at").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    in_slice = Window.partitionBy(*SLICE).orderBy(*order)
    life = Window.partitionBy(*SLICE, "life").orderBy(*order)
    replayed = (events.withColumn("life", F.count_if(F.col("op") != "update").over(in_slice))
                .select(*SLICE, "changed_at", "change_id",
                        (F.first("op").over(life) != "delete").alias("exists"),
                        *[F.last(f, ignorenulls=True).over(life).alias(f) for f in FIELDS]))
    state = F.struct("exists", *[F.when(F.col("exists"), F.col(f)).alias(f) for f in FIELDS])
    steps = (replayed.withColumn("next_at", F.lead("changed_at").over(in_slice))
             .where(~F.col("changed_at").eqNullSafe(F.col("next_at")))
             .withColumn("state", state)
             .withColumn("before", F.lag("state").over(in_slice)))
    return steps.where(F.col("changed_at").isNotNull() & (F.col("state") != F.col("before"))).select(
        *SLICE, F.col("changed_at").alias("valid_from"), "exists", *FIELDS)


def booking_history(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per booking and unbroken span in which its values held.

    ``valid_from`` is null for the state before any change, ``valid_to`` for a span
    that still holds; ``version`` counts the spans in time order.  Redelivered
    changes are copies and change nothing.  A step that leaves all values as they
    were starts no version, and a booking inserted again after its deletion does.
    """
    changed = changes.select("booking_id").distinct()
    # A change adds up to two rows, and each is held by several windows at once.
    rows = 4 * changes.count()
    table = by_booking(booking_state(bookings).drop("last_change_id")).distinct()
    first = table.select("booking_id", F.lit(BEFORE_ALL).cast("date").alias("day"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                         F.lit(True).alias("exists"), *FIELDS)
    touched = table.join(changed, "booking_id", "left_semi")
    points = by_booking(first.join(changed, "booking_id", "left_semi").unionByName(
        _turning_points(_slice_starts(touched, changes, rows), changes, rows)), rows, "day")
    days = points.groupBy(*SLICE).agg(F.count_if("exists").alias("n"), F.min("valid_from").alias("at"))
    by_day = Window.partitionBy("booking_id").orderBy("day")
    around = days.select(
        *SLICE, F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("earlier"),
        F.lead("at").over(by_day).alias("later_at"))
    in_day = Window.partitionBy(*SLICE).orderBy(F.col("valid_from").asc_nulls_first())
    spans = (points.withColumn("own", F.count_if("exists").over(in_day))
             .withColumn("next_at", F.lead("valid_from").over(in_day))
             .join(around, list(SLICE)).where("exists"))
    columns = ["booking_id", "version", "valid_from", "valid_to", *FIELDS]
    replayed = (spans.withColumn("version", (F.col("earlier") + F.col("own")).cast("int"))
                .withColumn("valid_to", F.coalesce("next_at", "later_at")).select(*columns))
    untouched = (first.join(changed, "booking_id", "left_anti")
                 .withColumn("version", F.lit(1))
                 .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).select(*columns))
    return replayed.unionByName(untouched).select(
        "booking_id", "version", "valid_from", "valid_to", "customer_id", "package_id", "session_at",
        "status", "total")
