"""Scans of the stored tables with their schemas enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studiobook.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; missing ones are null.

    Extra columns are dropped.  Casts are ``try_cast``, so a value that does
    not fit becomes null instead of failing the job.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    schema = schema or TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


#: Rows that a task holds, about, when a table is gathered by key.
ROWS_PER_TASK = 200_000


def in_bounded_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one task.

    A larger table is dealt to more tasks, so the memory of one doesn't grow with it.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def by_booking(df: DataFrame, rows: int | None = None, *also: str) -> DataFrame:
    """``df`` with the rows of a booking, or of a booking and ``also``, in one task.

    ``rows`` is the size of ``df`` where it is known or costly to count.
    """
    return in_bounded_tasks(df, df.count() if rows is None else rows, "booking_id", *also)


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id; rows that share a booking_id are copies.

    Copies are equal in every column, so whole rows are compared: filters on any
    column then reach the scan, which they can't past a choice of one row per key.
    """
    return by_booking(bookings).distinct()
