"""Versioned folders: a set of tables that replaces the previous set as one unit.

A version is written to a fresh folder below a stable root; a one-row
``manifest`` table is written last.  Readers take the newest version that has
a manifest, so they see either the old set or the new one, never a mix, and
no earlier version is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version(root: str) -> str:
    """A fresh version folder below ``root``; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, version: str, **fields) -> None:
    """Mark ``version`` complete by writing its manifest."""
    row = {"version": version, **{k: str(v) for k, v in fields.items()}}
    spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row)) \
        .coalesce(1).write.parquet(f"{version}/manifest")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root``, or None."""
    try:
        manifests = spark.read.parquet(f"{root.rstrip('/')}/version=*/manifest")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    row = manifests.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None
