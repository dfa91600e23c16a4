"""Exact deduplication through an extendible-hash index of all distinct texts.

The index is a Parquet folder of buckets.  A directory maps the leading bits of
a text's 64-bit key to its bucket: a bucket that holds more than ``capacity``
entries is split on its next bit, and the directory doubles when the deepest
bucket needs one bit more.  Texts that share a key form a chain in their bucket;
they were told apart by their bytes, so a colliding key never merges two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studiobook.llm.tables import SPACE, read, stored, unused_name, whole_text

#: Entries that one bucket may hold before it is split.
BUCKET_CAPACITY = 100_000
#: The deepest directory; buckets this deep chain whatever they hold.
MAX_DEPTH = 40


def without_space(text: Column) -> Column:
    """The text with every ASCII white space character deleted."""
    return F.translate(text, SPACE, "")


def _leading_bits(key: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit key as a number; 0 for depth 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (F.lit(64) - depth).cast("int")))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: key, hash, the document that stays, copies.

    Copies collapse inside each input task before the shuffle, so a text that
    fills a third of the table costs its reader one row per task.  The grouping
    compares key and text bytes.
    """
    rows = docs.select(
        "doc_id", F.length(whole_text()).alias("points"),
        without_space(whole_text()).alias("body")).withColumn("key", F.xxhash64("body"))
    best = F.min(F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("n"),
                          F.col("doc_id").alias("doc_id")))
    return (rows.groupBy("key", "body").agg(best.alias("best"), F.count("*").alias("group_size"))
            .select("key", F.sha2("body", 256).alias("text_sha256"),
                    F.col("best.doc_id").alias("keep_id"), "group_size"))


def directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY,
              max_depth: int = MAX_DEPTH) -> DataFrame:
    """Split overfull buckets bit by bit; return each bucket's depth and bits.

    Every turn of the loop counts the buckets at one more bit, but only below
    those that were overfull, so the entries read shrink with each doubling.
    The result has one row per bucket.
    """
    spark = entries.sparkSession
    keys = entries.select("key")
    total = keys.count()
    depth = max(0, (total // capacity).bit_length() - 1)
    settled = spark.createDataFrame([], "depth int, bits long")
    while True:
        counts = stored(keys.groupBy(_leading_bits(F.col("key"), depth).alias("bits"))
                        .agg(F.count("*").alias("n")), "hash-directory")
        full = (F.col("n") > capacity) & F.lit(depth < max_depth)
        settled = settled.unionByName(counts.where(~full).select(
            F.lit(depth).alias("depth"), "bits"))
        overfull = counts.where(full).select("bits")
        if overfull.isEmpty():
            return settled
        keys = keys.withColumn("bits", _leading_bits(F.col("key"), depth)).join(
            overfull, "bits", "left_semi").select("key")
        depth += 1


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of all distinct texts and return it.

    Columns: depth and bits (the bucket), key, chain (position among texts with
    the same key), text_sha256, keep_id, group_size.
    """
    entries = stored(distinct_texts(docs), "distinct-texts")
    buckets = directory(entries, capacity)
    depths = [r["depth"] for r in buckets.select("depth").distinct().collect()]
    addressed = entries.withColumn("at", F.explode(F.array(*[
        F.struct(F.lit(d).alias("depth"), _leading_bits(F.col("key"), d).alias("bits"))
        for d in depths] or [F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("bits"))])))
    owned = addressed.select("at.*", *entries.columns).join(buckets, ["depth", "bits"])
    chain = Window.partitionBy("depth", "bits", "key").orderBy("text_sha256")
    return stored(
        owned.repartition("depth", "bits").withColumn("chain", F.row_number().over(chain))
        .select("depth", "bits", "key", "chain", "text_sha256", "keep_id", "group_size"),
        "hash-index")


def deduplicate(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when they are identical after deleting ASCII white space; a
    null text is an empty one.  The longest original text stays, then the
    smallest doc_id; null ids come last.  Every input row gives one output row,
    so rows that repeat a kept doc_id are all marked as kept.  An empty table
    gives an empty result.  Other columns of ``docs`` are ignored.
    """
    index = build_index(docs, capacity).select("key", "text_sha256", "keep_id", "group_size")
    body = without_space(whole_text())
    looked_up = docs.select("doc_id", F.xxhash64(body).alias("key"),
                            F.sha2(body, 256).alias("text_sha256"))
    return looked_up.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that repeat both doc_id and text are one document and stay once.
    """
    kept_id, digest = unused_name(docs, "kept_id"), unused_name(docs, "digest")
    kept = deduplicate(docs).where("kept").select(
        F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(digest)).distinct()
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    rows = docs.dropDuplicates(["doc_id", "text"]) if repeated else docs
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id))
                     & (F.sha2(without_space(whole_text()), 256) == F.col(digest)), "left_semi")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return deduplicate(read(spark, root, "documents"))
