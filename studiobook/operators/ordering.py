"""Order-dependent helpers written to scale: dense indexes, bounded lists and
running totals that do not funnel a hot key or a global order into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studiobook.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small table whose size must stay under ``max_rows``.

    Used for catalogues and top-k lists that are attached to every row of a
    large table; it fails loudly instead of shipping a growing table.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is too large "
                         "to attach to every row")
    return rows


#: Catalogue entries that are sent to every task at most, in one row.
CATALOGUE_ROWS = 10_000


def best_items(rows: DataFrame, items: DataFrame, entries: Callable[[Column], Column], k,
               key: str = "customer_id", slice_rows: int = CATALOGUE_ROWS) -> DataFrame:
    """The first ``k`` catalogue entries of each row: ``key``, ``pos`` (from 0) and ``entry``.

    ``entries`` turns the array of catalogue rows into the row's candidates, as
    structs in which smaller ones come first; ``k`` may be a column.  Candidates are
    ranked inside the row, so none is shuffled.  The catalogue is sent to all tasks
    only up to ``slice_rows`` entries.  A larger one is cut into slices that are joined
    with the rows, and the best of each slice are ranked once more.
    """
    n = items.count()
    slices = max(1, -(-n // slice_rows))
    cut = items.groupBy(F.pmod(F.xxhash64(*items.columns[:1]), F.lit(slices)).alias("_slice")).agg(
        F.collect_list(F.struct(*items.columns)).alias("_items"))
    wanted = (k if isinstance(k, Column) else F.lit(k)).cast("int")
    if slices == 1:
        attached = rows.crossJoin(F.broadcast(cut))
    else:
        attached = rows.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).join(
            cut.withColumn("_slice", F.col("_slice").cast("int")), "_slice")
    best = attached.withColumn("_k", wanted).select(
        key, "_k", F.posexplode(F.slice(F.array_sort(entries(F.col("_items"))), F.lit(1), F.col("_k")))
        .alias("pos", "entry"))
    if slices > 1:
        best = best.withColumn("pos", F.row_number().over(
            Window.partitionBy(key).orderBy("entry")) - 1).where(F.col("pos") < F.col("_k"))
    return best.select(key, "pos", "entry")


def literal_array(values, element_type: str | None = None) -> Column:
    """An array literal of plain values, optionally cast to ``element_type``."""
    arr = F.array(*[F.lit(v) for v in values]) if values else F.array()
    return arr.cast(f"array<{element_type}>") if element_type else arr


def dense_index(ids: DataFrame, id_col: str, index_col: str = "idx") -> DataFrame:
    """Give every distinct ``id_col`` value its 0-based rank as an int index.

    The ids are range partitioned and sorted, so each task numbers its own
    slice; only the per-partition counts (one number per partition) meet on
    the driver.  The result is the same however the data is partitioned.
    Fails when there are more ids than a 32-bit index holds.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    ranged = (ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
              .repartitionByRange(id_col).sortWithinPartitions(id_col)
              .withColumn("_m", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_m"), _POS_BITS)
    pos = F.col("_m") - F.shiftleft(part, _POS_BITS)
    counts = (ranged.groupBy(part.alias("_p")).agg(F.count("*").alias("n"))
              .orderBy("_p").collect())
    offsets, running = {}, 0
    for r in counts:
        offsets[r["_p"]] = running
        running += r["n"]
    if running >= 2 ** 31:
        raise ValueError(f"{running} distinct {id_col} values exceed a 32-bit index")
    if not offsets:
        return ranged.select(id_col, F.lit(0).cast("int").alias(index_col)).limit(0)
    offset_map = F.create_map(*[x for k, v in offsets.items()
                                for x in (F.lit(k), F.lit(v))])
    return ranged.select(id_col, (offset_map[part] + pos).cast("int").alias(index_col))


def running_totals(df: DataFrame, group_col: str, bucket_col: str,
                   order_cols: list[str], sum_cols: dict[str, Column],
                   seq_col: str = "seq",
                   groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sequence number and running sums within ``group_col`` in ``order_cols`` order.

    ``bucket_col`` must grow with the order (for example the day of a
    timestamp that leads the order).  Rows are numbered inside each
    (group, bucket) slice, and only one summary row per slice is ordered per
    group, so a group holding a large share of all rows still spreads over
    many tasks.

    Copies must be removed before: a shuffle by (group, bucket) moves raw
    rows.  ``groups`` (one column, ``group_col``)
    keeps only those groups; it is applied to the slice summaries, which are
    far smaller than the rows.

    Returns the numbered rows and the kept slice summaries (group, bucket).
    """
    parted = df.repartition(group_col, bucket_col)
    in_slice = Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumn("_local_seq", F.row_number().over(in_slice))
    for name, expr in sum_cols.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr).over(upto))
    slices = parted.groupBy(group_col, bucket_col).agg(
        F.count("*").alias("_n"), *[F.sum(e).alias(f"_t_{n}") for n, e in sum_cols.items()])
    if groups is not None:
        slices = slices.join(groups, group_col, "left_semi")
    before = (Window.partitionBy(group_col).orderBy(bucket_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select(
        group_col, bucket_col,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior_n"),
        *[F.sum(f"_t_{n}").over(before).alias(f"_prior_{n}") for n in sum_cols])
    out = local.join(offsets, [group_col, bucket_col])
    out = out.withColumn(seq_col, (F.col("_prior_n") + F.col("_local_seq")).cast("int"))
    for name in sum_cols:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(
            F.col(f"_prior_{name}"), F.lit(0)))
    return (out.drop(*[c for c in out.columns if c.startswith("_") and c != bucket_col]),
            slices.select(group_col, bucket_col))


def prefix_sum(df: DataFrame, order_col: str, value_col: str,
               out_col: str = "sum_before") -> DataFrame:
    """Add the sum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique (aggregate first).  The rows are range
    partitioned by ``order_col``; each task sums its own slice and the
    per-partition totals (one number per partition) give the offsets, so no
    single task sees the whole order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_m", F.monotonically_increasing_id())
              .withColumn("_p", F.shiftright(F.col("_m"), _POS_BITS))
              .checkpoint())
    totals = (ranged.groupBy("_p").agg(F.sum(value_col).alias("t"))
              .orderBy("_p").collect())
    offsets, running = {}, 0
    for r in totals:
        offsets[r["_p"]] = running
        running += r["t"] or 0
    offset_map = (F.create_map(*[x for k, v in offsets.items()
                                 for x in (F.lit(k), F.lit(v))])
                  if offsets else F.create_map())
    before = (Window.partitionBy("_p").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = F.coalesce(F.sum(value_col).over(before), F.lit(0))
    return (ranged.withColumn(out_col, F.coalesce(offset_map[F.col("_p")], F.lit(0)) + local)
            .drop("_m", "_p"))
