"""Applying the booking app's change feed to the booking table.

The feed is delivered at least once and partly late, so the result must not
depend on arrival order.  Per booking, the last insert or delete (the anchor,
with the stored row as the earliest possible anchor) decides whether the row
exists; each field then takes the latest non-null update after the anchor,
else the anchor's value.  Every part of that rule is a maximum over
(changed_at, change_id).  A fold holds these maxima for one booking, deleted
ones too, so folds of any batches merge to the fold of all their changes.  The
plain booking table has lost that order: keep the folds where more changes follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studiobook.schemas import BOOKING_STATE
from studiobook.sources.tables import by_booking

FIELDS = ("customer_id", "package_id", "session_at", "status", "total")
STATE_COLUMNS = tuple(f.name for f in BOOKING_STATE.fields)
FOLD_COLUMNS = ("anchor", "last_update", *[f"upd_{f}" for f in FIELDS])


def booking_state(bookings: DataFrame) -> DataFrame:
    """The booking table as change-feed state.

    Copies of a booking are not removed here: they are identical, so the
    per-booking maximum in :func:`merge_folds` absorbs them without an
    extra shuffle.
    """
    cols = ["booking_id", *FIELDS]
    last = (F.col("last_change_id") if "last_change_id" in bookings.columns
            else F.lit(None).cast("bigint"))
    return bookings.select(*cols, last.alias("last_change_id"))


def _event_folds(events: DataFrame) -> DataFrame:
    """Every event as a fold of its own."""
    order = ["phase", "changed_at", "change_id"]
    is_anchor = F.col("op").isin("stored", "insert", "delete")
    is_update = F.col("op") == "update"
    return events.select(
        "booking_id",
        F.when(is_anchor, F.struct(*order, "op", *FIELDS, "last_change_id")).alias("anchor"),
        F.when(is_update, F.struct(*order)).alias("last_update"),
        *[F.when(is_update & F.col(f).isNotNull(), F.struct(*order, f)).alias(f"upd_{f}")
          for f in FIELDS])


def stored_folds(bookings: DataFrame) -> DataFrame:
    """The rows of a booking table as folds that are older than any change."""
    return _event_folds(booking_state(bookings).select(
        "booking_id", F.lit(0).alias("phase"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit("stored").alias("op"),
        *FIELDS, "last_change_id"))


def change_folds(changes: DataFrame) -> DataFrame:
    """Every change as a fold.  Redelivered changes are exact copies, which merge away."""
    return _event_folds(changes.select(
        "booking_id", F.lit(1).alias("phase"), "changed_at", "change_id",
        F.lower(F.trim("op")).alias("op"), *FIELDS,
        F.col("change_id").alias("last_change_id")))


def merge_folds(folds: DataFrame) -> DataFrame:
    """One fold per booking, in one aggregation with map-side partial results."""
    return folds.groupBy("booking_id").agg(*[F.max(c).alias(c) for c in FOLD_COLUMNS])


def merge_into_table(stored: DataFrame, fed: DataFrame, rows: int | None = None) -> DataFrame:
    """One fold per booking from those of a table and of its feed.

    Few stored rows share a booking, so they are gathered before they are merged:
    no task has to sort its share of the table first.  ``fed`` comes merged, as one
    booking may have very many changes.
    """
    return merge_folds(by_booking(stored.unionByName(fed), rows))


def folds_after(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """One fold per booking of the table after ``changes``, deleted ones too."""
    return merge_into_table(stored_folds(bookings), merge_folds(change_folds(changes)),
                            bookings.count() + changes.count())


def _ord(name: str):
    return F.struct(F.col(f"{name}.phase"), F.col(f"{name}.changed_at"),
                    F.col(f"{name}.change_id"))


def is_present():
    """Whether the booking of a merged fold exists."""
    return F.col("anchor").isNotNull() & (F.col("anchor.op") != "delete")


def folded_fields() -> list:
    """The fields of a merged fold's booking, as they stand after all its changes."""
    anchor, cols = _ord("anchor"), []
    for f in FIELDS:
        newer = F.col(f"upd_{f}").isNotNull() & (_ord(f"upd_{f}") > anchor)
        cols.append(F.when(newer, F.col(f"upd_{f}.{f}")).otherwise(F.col(f"anchor.{f}"))
                    .alias(f))
    return cols


def setting_change(field: str):
    """The change that last set ``field`` in a merged fold; null for the stored row."""
    newer = F.col(f"upd_{field}").isNotNull() & (_ord(f"upd_{field}") > _ord("anchor"))
    return F.when(newer, F.col(f"upd_{field}.change_id")).otherwise(F.col("anchor.change_id"))


def resolve_folds(folded: DataFrame) -> DataFrame:
    """Booking rows from merged folds; deleted bookings drop out."""
    newer_update = F.col("last_update").isNotNull() & (_ord("last_update") > _ord("anchor"))
    return folded.where(is_present()).select(
        "booking_id", *folded_fields(),
        F.when(newer_update, F.col("last_update.change_id"))
        .otherwise(F.col("anchor.last_change_id")).alias("last_change_id"))


def apply_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """The booking table after a batch of inserts, updates and deletes.

    Applied per booking in (changed_at, change_id) order: an insert replaces
    the row, an update overwrites its non-null fields on an existing row, a
    delete removes it.  Redelivered changes apply once, and applying the same
    batch again changes nothing.
    """
    return resolve_folds(folds_after(bookings, changes))


def bookings_as_of(bookings: DataFrame, changes: DataFrame, instant) -> DataFrame:
    """The booking table as it stood at ``instant``: changes made before it only."""
    at = F.lit(instant).cast("timestamp_ntz")
    return apply_changes(bookings, changes.where(F.col("changed_at") < at))
