"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is served at a rate given by
its weight.  A document's virtual finish time is the number of words its source
has served up to it, half of its own included, divided by the weight.  Reading all
queues in order of finish time gives the mix; it ends when the word budget is spent.
A source that has been served as often as allowed is dry, and the others share what
it leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studiobook.llm.tables import WORD, read, stored, unused_name, whole_text
from studiobook.operators.ordering import prefix_sum, running_totals

#: Weights of the sources in name order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: How often a document may be served at most.
MAX_EPOCHS = 3
#: Documents that share one slice of a source's shuffled order, on average.
SLICE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of every source.

    ``sized`` has source and size.  The targets share the sum of all sizes by
    weight, but none passes ``max_epochs`` times its source; what such a source
    leaves is shared by weight among the others.  With the sources in the order
    in which they run dry, the mix ends at the largest of the times at which the
    budget would be spent if the first 0, 1, 2, ... of them ran dry.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (rank % len(weights) + 1).cast("int"))
    full = (F.col("source_size") * max_epochs).cast("double")
    everything = Window.partitionBy()
    dry = Window.orderBy(full / F.col("weight"), "rank")
    before = dry.rowsBetween(Window.unboundedPreceding, -1)
    onwards = dry.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything)
    spent = (budget - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (totals.withColumn("rank", rank).withColumn("weight", weight)
            .withColumn("_end", spent)
            .withColumn("end_time", F.max("_end").over(everything))
            .withColumn("target", F.least(full, F.col("end_time") * F.col("weight")))
            .select("source", "rank", "weight", "source_size", "target"))


def _finish(epoch: Column) -> Column:
    """Virtual finish time of a document in the given turn (from 0) of its source.

    A document counts as finished once half of its words are served; so every source
    ends within about half a document of its target, not a whole one below it.
    """
    return (F.col("served") - F.col("size") / 2 + epoch * F.col("source_size")) / F.col("weight")


def end_of_mix(queues: DataFrame, max_epochs: int = MAX_EPOCHS) -> float | None:
    """The finish time at which the word budget is spent; None if there are no words.

    All servings are sorted by finish time over range partitions and their words added up.
    """
    budget = queues.agg(F.sum("size")).first()[0]
    if not budget:
        return None
    servings = queues.where("source_size > 0").select(
        "doc_id", "size", "served", "source_size", "weight",
        F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")).select(
        F.struct(_finish(F.col("epoch")).alias("finish"), "doc_id", "epoch", "size").alias("place"), "size")
    within = F.col("sum_before") + F.col("size") / 2 <= F.lit(budget)
    return prefix_sum(servings, "place", "size").where(within).agg(F.max("place.finish")).first()[0]


def fair_queue(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
               max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often the mix serves each document, and when for the first time.

    Columns: doc_id, size, source_size, target, epochs, finish_time.  A null
    text has no words, a null source is a source of its own, and a source
    without words is never served.  Each source is shuffled by a seeded hash of
    doc_id, so reruns agree.  The document at which the budget is spent is served if at
    least half of it fits.  A source's running word count is built from slices
    of its shuffled order, so a source that holds a third of all rows still
    spreads over many tasks.  Repeated rows count as separate documents; other
    columns are ignored.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               word_count(whole_text()).alias("size")), "mix-sizes")
    targets = stored(source_targets(sized, weights, max_epochs), "mix-targets")
    slices = max(1, sized.count() // SLICE_ROWS)
    shuffled = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "rank", "weight", "source_size", "target",
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    shuffled = shuffled.withColumn(
        "slice", F.floor((F.shiftright("draw", 32) + 2 ** 31) * slices / 2 ** 32))
    served, _ = running_totals(shuffled, "rank", "slice", ["draw", "doc_id", "size"],
                               {"served": F.col("size")})
    queues = stored(served, "mix-queues")
    end = end_of_mix(queues, max_epochs)
    in_time = [F.when((F.col("source_size") > 0) & (_finish(F.lit(e)) <= F.lit(end).cast("double")), 1)
               .otherwise(0) for e in range(max_epochs)]
    return queues.select(
        "doc_id", "size", "source_size", "target", sum(in_time, F.lit(0)).alias("epochs"),
        _finish(F.lit(0)).alias("finish_time"),
        (F.col("source_size") / F.col("weight")).alias("epoch_time"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents in serving order, repeated as often as they are served.

    Keeps the columns of ``docs``.  The rows are range partitioned and sorted by
    virtual finish time, so reading the output files in order reads the mix.
    Rows that repeat a doc_id are served once per row.
    """
    served, finish = unused_name(docs, "served_id"), unused_name(docs, "finish")
    plan = (fair_queue(docs, seed).where("epochs > 0")
            .groupBy("doc_id").agg(F.min("finish_time").alias("f"), F.min("epoch_time").alias("e"),
                                   F.max("epochs").alias("n"))
            .select(F.col("doc_id").alias(served), F.posexplode(F.sequence(F.lit(1), "n")), "f", "e")
            .select(served, (F.col("f") + F.col("pos") * F.col("e")).alias(finish)))
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col(served)))
    return (joined.repartitionByRange(finish, served).sortWithinPartitions(finish, served)
            .drop(finish, served))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    return fair_queue(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("epochs")).alias("taken"))
