"""Merging per-key folds written by micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studiobook.sources.sinks import write_table
from studiobook.sources.versions import commit_version, latest_version, new_version


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``root/batch_id=<id>``.

    A batch replayed after a failure appends the same rows again; every
    reader merges by maximum or keeps one row per key, so the repeat changes
    nothing and no earlier output is ever deleted.
    """
    df.write.mode("append").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batch_outputs(spark, root: str, schema) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty when no batch ran yet)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def trigger_options(max_files_per_trigger: int | None) -> dict:
    """File-source options: all new files per batch unless a cap is given.

    By default the file source skips files more than a week older than the
    newest one it has seen; a copied or restored export keeps its old time, so
    the age limit is set beyond any real file.
    """
    age = {"maxFileAge": "36500d"}
    return age if max_files_per_trigger is None else {
        **age, "maxFilesPerTrigger": str(max_files_per_trigger)}


def state_and_batches(start: DataFrame, fold_root: str,
                      states: str | None) -> tuple[DataFrame, DataFrame]:
    """The newest state below ``states``, else ``start``, and the batches it doesn't hold."""
    spark, schema = start.sparkSession, start.schema
    batches = read_batch_outputs(
        spark, fold_root, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    version = latest_version(spark, states) if states else None
    if version is None:
        return start, batches
    held = int(spark.read.parquet(f"{version}/manifest").first()["held_batch"])
    return (spark.read.schema(schema).parquet(f"{version}/folds"),
            batches.where(F.col("batch_id") > held))


def compact_folds(start: DataFrame, fold_root: str, states: str,
                  merge: Callable[[DataFrame], DataFrame]) -> int:
    """Merge all batches into a new state below ``states``.

    Returns the number of the last batch that readers skip from now on (-1: none).
    The newest batch may still be replayed after a failure, so it is read again.
    """
    spark = start.sparkSession
    state, batches = state_and_batches(start, fold_root, states)
    newest = batches.agg(F.max("batch_id").alias("b")).first()["b"]
    previous = latest_version(spark, states)
    if newest is None and previous is not None:
        return int(spark.read.parquet(f"{previous}/manifest").first()["held_batch"])
    held = -1 if newest is None else newest - 1
    version = new_version(states)
    write_table(merge(state.unionByName(batches.drop("batch_id"))), f"{version}/folds")
    commit_version(spark, version, held_batch=held)
    return held
