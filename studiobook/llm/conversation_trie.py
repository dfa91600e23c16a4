"""The prefix trie of all conversations: what they share, and what sharing saves.

Turns are hashed first, so that only a few numbers a turn are moved.  A beginning of
a conversation is named by its length and a running hash of its turns; counting
these names gives the nodes.  Most nodes have one member and follow from it alone.
The shared ones form a small trie, whose paths are sorted into shards.  Each shard
writes its part as balanced parentheses: the closing parenthesis of a node bounds
its subtree, leaves are counted as ``()`` pairs, and cumulative sums give savings.
A path that leads into several shards, the spine of the shards, is merged at last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studiobook.llm.tables import stored

#: What names a node: its depth and two hashes of the turns that lead to it.
NAME = ["depth", "hash_a", "hash_b"]


class Parentheses:
    """A tree as balanced parentheses, with the least excess of every block."""

    BLOCK = 256

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        starts = np.arange(0, len(opens), self.BLOCK)
        self.least = np.minimum.reduceat(self.excess, starts) if len(opens) else starts
        self.rank = np.concatenate([[0], np.cumsum(opens)])
        pairs = opens[:-1] & ~opens[1:]
        self.pairs = np.concatenate([[0], np.cumsum(pairs), [pairs.sum()]])

    def find_close(self, at: int) -> int:
        """The place of the parenthesis that closes the one opened at ``at``."""
        wanted = self.excess[at] - 1
        block = at // self.BLOCK
        inside = np.flatnonzero(self.excess[at:(block + 1) * self.BLOCK] <= wanted)
        if len(inside):
            return at + int(inside[0])
        block += 1
        while self.least[block] > wanted:
            block += 1
        start = block * self.BLOCK
        return start + int(np.argmax(self.excess[start:start + self.BLOCK] <= wanted))

    def leaves(self, at: int, close: int) -> int:
        """Leaves of the subtree between two matching parentheses."""
        return int(self.pairs[close] - self.pairs[at])


def _shard_sums(shard: int, paths: Iterator[list[dict]]) -> Iterator[tuple]:
    """Subtree sums of one shard's nodes, from its sorted paths.

    Nodes above the first path's leaf may also lie in an earlier shard: what they
    add themselves is left out here and added once when the shards are merged.
    """
    opens, nodes, before, last_of_first = [], [], [], 0
    for path in paths:
        same = 0
        while same < min(len(path), len(before)) and all(
                path[same][k] == before[same][k] for k in NAME):
            same += 1
        opens += [False] * (len(before) - same) + [True] * (len(path) - same)
        nodes += path[same:]
        last_of_first = last_of_first or len(path)
        before = path
    if not nodes:
        return
    tree = Parentheses(np.array(opens + [False] * len(before)))
    starts = np.flatnonzero(tree.opens)
    own = np.array([[n["saved"], n["lone"]] for n in nodes], dtype=np.int64)
    counted = own.copy()
    counted[:last_of_first - 1] = 0
    sums = np.concatenate([[[0, 0]], np.cumsum(counted, axis=0)])
    last_path = {n["depth"]: (n["hash_a"], n["hash_b"]) for n in before}
    for i, (node, at) in enumerate(zip(nodes, starts.tolist(), strict=True)):
        close = tree.find_close(at)
        saved, lone = sums[tree.rank[close]] - sums[i]
        yield (*(node[k] for k in NAME), shard, i < last_of_first - 1,
               last_path.get(node["depth"]) == (node["hash_a"], node["hash_b"]),
               int(own[i, 0]), int(own[i, 1]), int(saved), int(lone) + tree.leaves(at, close))


_SUMS = pa.schema([("depth", pa.int64()), ("hash_a", pa.int64()), ("hash_b", pa.int64()),
                   ("shard", pa.int64()), ("on_first", pa.bool_()), ("on_last", pa.bool_()),
                   ("own_saved", pa.int64()), ("own_lone", pa.int64()), ("saved_tokens", pa.int64()),
                   ("n_leaves", pa.int64())])
_SUMS_SQL = ("depth long, hash_a long, hash_b long, shard long, on_first boolean, on_last boolean, "
             "own_saved long, own_lone long, saved_tokens long, n_leaves long")


def _shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path.as_py() for batch in batches for path in batch.column("path"))
    found = list(_shard_sums(TaskContext.get().partitionId(), paths))
    for start in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*found[start:start + 10_000]), _SUMS, strict=True)],
            schema=_SUMS)


def _merge_spines(sums: DataFrame) -> DataFrame:
    """Subtree sums over all shards.

    What a node on a first path adds itself counts in the first shard that has the
    node, for the node and for all above it on that path.
    """
    spine = sums.where("on_first OR on_last").withColumn(
        "first_shard", F.min("shard").over(Window.partitionBy(*NAME))).where("on_first")
    upward = Window.partitionBy("shard").orderBy(F.desc("depth"))
    new = F.col("shard") == F.col("first_shard")
    left_out = spine.select(
        *NAME, F.sum(F.when(new, F.col("own_saved")).otherwise(0)).over(upward).alias("saved_tokens"),
        F.sum(F.when(new, F.col("own_lone")).otherwise(0)).over(upward).alias("n_leaves"))
    return (sums.select(*NAME, "saved_tokens", "n_leaves").unionByName(left_out)
            .groupBy(*NAME).agg(F.sum("saved_tokens").alias("saved_tokens"),
                                F.sum("n_leaves").alias("n_leaves")))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    held = []
    for name, members in groupby(rows, key=itemgetter(0, 1, 2)):
        digest, joint = hashlib.sha256(), b""
        for member in members:
            digest.update(joint + str(member[3]).encode())
            joint = b","
        held.append((*name, digest.hexdigest()))
        if len(held) == 10_000:
            yield _digest_batch(held)
            held = []
    if held:
        yield _digest_batch(held)


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NAME, "ends_sha256"])


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and beginning, the empty one included, by name."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_first(), "turn_a", "turn_b")
    up_to = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(role, text).alias("turn_a"), F.xxhash64(text, F.lit("|"), role).alias("turn_b"),
        F.octet_length(text).cast("long").alias("size"))
    named = (hashed.withColumn("depth", F.row_number().over(in_order).cast("long"))
             .withColumn("step_a", F.xxhash64("turn_a", "depth"))
             .withColumn("step_b", F.xxhash64("depth", "turn_b"))
             .withColumn("hash_a", F.bit_xor("step_a").over(up_to))
             .withColumn("hash_b", F.bit_xor("step_b").over(up_to))
             .withColumn("is_end", F.lead("depth").over(in_order).isNull()))
    rows = named.select("conv_id", *NAME, F.col("hash_a").bitwiseXOR(F.col("step_a")).alias("up_a"),
                        F.col("hash_b").bitwiseXOR(F.col("step_b")).alias("up_b"), "size", "is_end")
    none = F.lit(0).cast("long")
    spoken = rows.where("depth = 1").select("conv_id", F.lit(True).alias("spoken"))
    roots = members.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(
        spoken, "conv_id", "left").select(
            "conv_id", *[none.alias(c) for c in (*NAME, "up_a", "up_b", "size")],
            F.col("spoken").isNull().alias("is_end"))
    return rows.unionByName(roots)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """Every distinct beginning of the conversations as a node of their prefix trie.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  Turns
    count in the order of ``turn``, null first; a null role or text is empty.
    ``members`` lists the conversations, so that those without turns count at the
    root; by default they are the ones in ``turns``.  conv_id must not be null.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number of
    turns.  Returned are also ``parent_conv_id`` (null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes that are stored once instead of once a member, over the
    subtree) and ``ends_sha256`` (hash of the members that end at the node, their ids
    ascending and joined by commas).  No conversation gives no rows.

    A conversation is put in order by one task, which spills; its turns are a few
    numbers each.  ``shards`` sets the number of shards; Spark chooses it otherwise.
    """
    rows = stored(_prefixes(turns, turns if members is None else members), "conversation-prefixes")
    nodes = stored(rows.groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("up_a", "up_b", "size")]), "conversation-nodes")
    single = F.col("n_convs") == 1
    children = (nodes.where("depth > 0")
                .groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("hash_a"),
                         F.col("up_b").alias("hash_b"))
                .agg(F.count("*").alias("n_children"), F.count_if(single).alias("lone")))
    counted = stored(nodes.join(children, NAME, "left").fillna(0, ["n_children", "lone"]),
                     "conversation-node-counts")
    shared = counted.where(~single)
    # A shared node without shared children is a leaf here.  Its pair of parentheses
    # stands for one leaf, so it adds one less than its children of one member.
    is_tip = F.col("n_children") == F.col("lone")
    tips = shared.where(is_tip).select("conv_id", F.col("depth").alias("tip_depth"))
    added = shared.select(
        *NAME, ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        (F.col("lone") - F.when(is_tip & (F.col("lone") > 0), 1).otherwise(0)).alias("lone"))
    paths = (rows.join(tips, "conv_id").where(F.col("depth") <= F.col("tip_depth"))
             .select("conv_id", *NAME).join(added, NAME)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(
                 F.struct(*NAME, "saved", "lone"))).alias("path")).select("path"))
    dealt = paths.repartitionByRange(shards, "path") if shards else paths.repartitionByRange("path")
    sums = stored(dealt.sortWithinPartitions("path").mapInArrow(_shard_batches, _SUMS_SQL),
                  "conversation-shards")
    ends = (rows.where("is_end").select(*NAME, "conv_id").repartition(*NAME)
            .sortWithinPartitions(*NAME, "conv_id")
            .mapInArrow(_id_digests, "depth long, hash_a long, hash_b long, ends_sha256 string"))
    parents = shared.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("up_a"),
                            F.col("hash_b").alias("up_b"), F.col("conv_id").alias("parent"))
    return (counted.join(_merge_spines(sums), NAME, "left").join(ends, NAME, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
