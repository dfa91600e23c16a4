"""Keeping the booking table current from the app's change feed as a stream.

Each micro-batch reduces its changes to per-booking folds (see
:mod:`studiobook.operators.changes`) and stores them.  Folds combine by
taking maxima, so redelivered changes apply once, late changes land in
(changed_at, change_id) order whatever batch they arrive in, and a replayed
batch changes nothing.  The stream keeps no state of its own: the work of a
batch is proportional to the batch, and the booking table is read as the
stored rows merged with the folds (:func:`current_bookings`).  From time to time
:func:`compact_bookings` merges the batches into one stored state; readers then
skip them, and their folders may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studiobook.operators import changes as change_ops
from studiobook.schemas import BOOKING_CHANGES
from studiobook.streaming.folds import (
    compact_folds,
    state_and_batches,
    trigger_options,
    write_batch_output,
)


def _fold(changes: DataFrame) -> DataFrame:
    return change_ops.merge_folds(change_ops.change_folds(changes))


def start_change_stream(spark: SparkSession, source: str, fold_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream change files from ``source`` into per-batch folds under ``fold_root``."""
    stream = (spark.readStream.schema(BOOKING_CHANGES)
              .options(**trigger_options(max_files_per_trigger)).parquet(source))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(_fold(batch), fold_root, batch_id)

    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bookings(spark: SparkSession, bookings: DataFrame, fold_root: str,
                     states: str | None = None) -> DataFrame:
    """The booking table: the stored rows merged with every stored fold.

    ``states`` is the folder that :func:`compact_bookings` writes to; its newest
    state takes the place of ``bookings`` and of the batches merged into it.
    """
    state, batches = state_and_batches(change_ops.stored_folds(bookings), fold_root, states)
    return change_ops.resolve_folds(
        change_ops.merge_into_table(state, batches.drop("batch_id")))


def compact_bookings(spark: SparkSession, bookings: DataFrame, fold_root: str,
                     states: str) -> int:
    """Merge all batches into a new state below ``states``.

    Returns the number of the last batch that readers skip from now on (-1: none).
    The newest batch may still be replayed after a failure, so it is read again.
    """
    return compact_folds(change_ops.stored_folds(bookings), fold_root, states, change_ops.merge_folds)
