"""Reproducible shuffling of a table into shards by a permutation of row numbers.

A Feistel network permutes the row numbers; a number that leaves the table is
permuted again until it falls inside (cycle walking).  Where a row goes follows
from its number, the table's size and the seed alone, so a reader can compute the
shard and slot of any row, or invert them, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.tables import read, whole_text
from studiobook.session import ensure_checkpoint_dir

SHARDS = 16
ROUNDS = 6
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low bits


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    """The round function: any mixing function of one half and the round's key."""
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(1, 2 ** 62, ROUNDS)]


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permute row numbers 0 to ``size`` - 1; ``inverse`` undoes it."""
    half_bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    keys = _round_keys(seed)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        if inverse:
            for k in reversed(keys):
                left, right = right ^ (_scramble(left, k) & mask), left
        else:
            for k in keys:
                left, right = right, left ^ (_scramble(right, k) & mask)
        out[walking] = (left << bits) | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def row_numbers(rows: DataFrame, order: list[str], number_col: str = "row_number") -> tuple[DataFrame, int]:
    """Number the rows from 0 in a global order; return them and their count.

    The rows are range partitioned, so each task numbers its own slice; one
    count per partition reaches the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_m", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(F.col("_m"), _POSITION_BITS)
    starts, total = [], 0
    for r in ranged.groupBy(part.alias("p")).count().orderBy("p").collect():
        starts.append((r["p"], total - (r["p"] << _POSITION_BITS)))
        total += r["count"]
    offsets = rows.sparkSession.createDataFrame(starts, "_p long, _shift long")
    numbered = ranged.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return numbered.withColumn(number_col, F.col("_m") + F.col("_shift")).drop("_m", "_p", "_shift"), total


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal all documents into ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none),
    text_crc32, row_number, shard and slot.  Rows are numbered in the order of
    doc_id (null first), size and checksum, so only equal rows could trade
    places.  An empty table gives an empty result.
    """
    data = whole_text().cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    numbered, total = row_numbers(rows, ["doc_id", "size", "text_crc32"])

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select("doc_id", "size", "text_crc32", "row_number",
                         (F.col("_place") % shards).cast("int").alias("shard"),
                         F.expr(f"_place div {shards}").alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard and slot; row counts of shards are near equal."""
    return shard(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
