"""Ingesting spreadsheet exports as they land in a folder.

Each micro-batch cleans, types and validates the rows of the files it
picked up, stores its rejected rows in the quarantine and its latest valid
row per booking reference as a fold.  The staging table is the maximum over
all folds by (source_file, source_row), so a re-uploaded file or a replayed
batch changes nothing and the result does not depend on how files are
grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studiobook.operators import sheet
from studiobook.plans.loading import typed_rows
from studiobook.schemas import SHEET_ROWS, TYPED_SHEET_ROWS
from studiobook.streaming.folds import (
    compact_folds,
    read_batch_outputs,
    state_and_batches,
    trigger_options,
    write_batch_output,
)

_ORDER = ("source_file", "source_row")
_REST = [c for c in TYPED_SHEET_ROWS.names if c not in _ORDER and c != "booking_ref"]


def _fold(valid: DataFrame) -> DataFrame:
    return valid.groupBy("booking_ref").agg(F.max(F.struct(*_ORDER, *_REST)).alias("latest"))


def start_sheet_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream sheet-row files from ``source``; store folds and quarantine under ``out``."""
    stream = (spark.readStream.schema(SHEET_ROWS)
              .options(**trigger_options(max_files_per_trigger)).parquet(source))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = typed_rows(batch).persist()
        valid, rejected = sheet.split_valid(checked)
        write_batch_output(rejected, f"{out}/quarantine", batch_id)
        write_batch_output(_fold(valid), f"{out}/folds", batch_id)
        checked.unpersist()

    writer = (stream.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def fold_schema(spark: SparkSession):
    return _fold(spark.createDataFrame([], TYPED_SHEET_ROWS)).schema


def _latest(folds: DataFrame) -> DataFrame:
    return folds.groupBy("booking_ref").agg(F.max("latest").alias("latest"))


def staging_rows(spark: SparkSession, out: str) -> DataFrame:
    """The staging table: one typed valid row per booking_ref, the latest by file and row.

    It is the newest merged copy that :func:`compact_staging` wrote, merged with the
    batches since.
    """
    merged, batches = state_and_batches(spark.createDataFrame([], fold_schema(spark)),
                                        f"{out}/folds", f"{out}/merged")
    latest = _latest(merged.unionByName(batches.drop("batch_id")))
    return latest.select(*[F.col(f"latest.{c}").alias(c) if c != "booking_ref"
                           else F.col("booking_ref") for c in TYPED_SHEET_ROWS.names])


def quarantine_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rejected rows with their reasons, each (source_file, source_row) once."""
    schema = sheet.validate_rows(spark.createDataFrame([], TYPED_SHEET_ROWS)) \
        .drop("valid").schema
    return read_batch_outputs(spark, f"{out}/quarantine", schema) \
        .dropDuplicates(["source_file", "source_row"])


def compact_staging(spark: SparkSession, out: str) -> int:
    """Merge the batches into the staging table by booking_ref, as a new copy.

    Returns the last batch that readers skip from now on; see :func:`compact_folds`.
    """
    return compact_folds(spark.createDataFrame([], fold_schema(spark)), f"{out}/folds",
                         f"{out}/merged", _latest)
