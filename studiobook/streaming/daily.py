"""Daily new bookings per package from the change feed, as a stream.

Only inserts count, each change_id once.  A change that arrives more than
the allowed lateness after it was made is left out and written to a side
table instead.  The event-time watermark trails the latest change time by
one second more, so a change that is late by exactly the allowed time still
counts; since the feed arrives in received_at order, an on-time
change is never behind it, so dropping late changes explicitly makes the
counts independent of batch boundaries, and the state of a day is released
once the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studiobook.schemas import BOOKING_CHANGES, MONEY_SUM
from studiobook.streaming.folds import read_batch_outputs, trigger_options, write_batch_output

LATENESS = "24 hours"

#: Parts of the stream's state at most.  It holds about a day of changes, and every
#: part costs each batch a task, which reports its state to the driver.
STATE_PARTITIONS = 24


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in ``STATE_PARTITIONS`` parts at most."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def _late(col_received="received_at", col_changed="changed_at", lateness: str = LATENESS):
    return F.col(col_received) > F.col(col_changed) + F.expr(f"INTERVAL {lateness}")


def wall_clock_instant(col: str):
    """A wall-clock timestamp as the instant with the same UTC reading.

    Watermarks need an instant; taking the wall-clock value as UTC keeps
    one-day windows on the studio's calendar days in any session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def start_daily_streams(spark: SparkSession, source: str, out: str, checkpoint: str,
                        lateness: str = LATENESS, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the counting stream and the late side-output stream."""
    def read():
        return (spark.readStream.schema(BOOKING_CHANGES)
                .options(**trigger_options(max_files_per_trigger)).parquet(source)
                .where(F.lower(F.trim("op")) == "insert"))

    on_time = (read().where(~_late(lateness=lateness))
               .withColumn("_event", wall_clock_instant("changed_at"))
               .withWatermark("_event", f"{lateness} 1 second")
               .dropDuplicates(["change_id", "_event"])
               .groupBy(F.window("_event", "1 day").alias("w"),
                        F.to_date("changed_at").alias("day"), "package_id")
               .agg(F.count("*").alias("n_inserts"),
                    F.sum("total").cast(MONEY_SUM).alias("inserted_total")))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(
            batch.select("day", "package_id", "n_inserts",
                         "inserted_total", F.lit(batch_id).cast("bigint").alias("version")),
            f"{out}/daily", batch_id)

    def trig(writer):
        return writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="1 minute")

    with _few_state_partitions(spark):
        counts = trig(on_time.writeStream.outputMode("update").foreachBatch(store)
                      .option("checkpointLocation", f"{checkpoint}/daily")).start()
    late = trig(read().where(_late(lateness=lateness)).writeStream.format("parquet")
                .option("path", f"{out}/late")
                .option("checkpointLocation", f"{checkpoint}/late")).start()
    return [counts, late]


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest count per day and package across all stored batch outputs."""
    schema = ("day date, package_id string, n_inserts bigint, "
              "inserted_total decimal(28,2), version bigint")
    rows = read_batch_outputs(spark, f"{out}/daily", schema)
    latest = rows.groupBy("day", "package_id").agg(
        F.max(F.struct("version", "n_inserts", "inserted_total")).alias("l"))
    return latest.select("day", "package_id", F.col("l.n_inserts").alias("n_inserts"),
                         F.col("l.inserted_total").alias("inserted_total"))


def late_changes(spark: SparkSession, out: str) -> DataFrame:
    """The changes left out as late, each change_id once."""
    return spark.read.schema(BOOKING_CHANGES).parquet(f"{out}/late") \
        .dropDuplicates(["change_id"])
