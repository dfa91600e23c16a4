"""Near duplicates by an exact Jaccard join on word shingles with parity sketches.

A document's sketch spreads its shingles over cells and keeps the XOR of the
hashes in each cell.  A shingle that only one of two documents has changes one
cell at most, so two documents differ in no more cells than their symmetric
difference has shingles.  Similar documents therefore agree in some cells that
are not empty (pigeonhole), and it is enough to compare documents that share one.

Of its cells a document only files a few: the fullest come first in an order
that all documents share, and as many as the largest allowed difference plus one
are certain to hold a shared one.  Documents that share a cell meet in the group
of the smallest of them; there bit sketches, whose Hamming distance is a lower
bound of the symmetric difference, sort out most pairs and the shingles decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studiobook.llm.shingles import mixed, shingle_set
from studiobook.llm.tables import read, stored, unused_name, whole_text
from studiobook.operators.components import connected_components

#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: A size band reaches from its lowest shingle count to this many times it.
BAND_RATIO = 4
#: Shingles per cell for the largest documents of a band.
CELL_SHINGLES = 3
#: Shingles that the documents of one comparison task hold together, about.
BLOCK_SHINGLES = 2_000_000
#: Documents of one comparison task, about.
BLOCK_DOCS = 4_000
#: Up to this many rows of blocks are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: One document in so many is looked at to find keys that very many documents file.
FULL_SAMPLE = 64
#: Sampled documents from which on a key counts as full.
FULL_COUNT = 50
#: At most so many full keys, the fullest first, are handled apart.  Every other key
#: then holds at most about one in so many of all filed keys.
FULL_KEYS = 10_000


def largest_difference(n: int) -> int:
    """Most shingles in which a document of ``n`` can differ from a linked one.

    Linked sizes a <= b have a >= 0.8 b, and the difference is at most
    (a + b) / 9; that is largest for b = 1.25 a.
    """
    return n * (100 - PERCENT) // PERCENT


def filed_cells(shingles: np.ndarray, band: int) -> np.ndarray:
    """The cells of a parity sketch that a document files in a size band.

    When too many cells are empty for the pigeonhole argument, the document files
    all of them and sketches itself again with twice the cells, until it holds.
    A pair is found at the first level at which it holds for one of the two.
    """
    difference = largest_difference(len(shingles))
    cells = max(64, BAND_RATIO ** (band + 1) // CELL_SHINGLES)
    out, level = [], 0
    while True:
        cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        content = np.bitwise_xor.reduceat(shingles, starts)
        keys = mixed(content + np.uint64((band * 64 + level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        if len(keys) > difference:
            filled = np.diff(np.r_[starts, len(shingles)])
            out.append(keys[np.lexsort((keys, -filled))[:difference + 1]])
            return np.concatenate(out)
        out.append(keys)
        cells, level = cells * 2, level + 1


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """All keys a document files: in its own size band, and in the next one if
    a linked document can be that large."""
    n = len(shingles)
    if n == 0:
        return shingles
    band = 0
    while BAND_RATIO ** (band + 1) <= n:
        band += 1
    keys = [filed_cells(shingles, band)]
    if n * 100 >= PERCENT * BAND_RATIO ** (band + 1):
        keys.append(filed_cells(shingles, band + 1))
    return np.concatenate(keys)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sizes, prints, keys = [], [], []
            for text in part.column("text"):
                s = shingle_set(text.as_py())
                sizes.append(len(s))
                prints.append((np.bitwise_xor.reduce(s), mixed(s).sum(dtype=np.uint64)))
                keys.append(sketch_keys(s).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            marks = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "print_a", "print_b", "keys"])


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, a 128-bit print of the set, filed keys."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .mapInArrow(_sketch_batches, "doc_id long, n_shingles long, print_a long, print_b long, "
                                     "keys array<long>")


def linked_pairs(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect every linked set of a group, as pairs of positions.

    Sets already connected are not compared again, so a group gives fewer links
    than it has sets.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    words = int(min(256, 2 ** max(2, int(np.ceil(np.log2(max(1, sizes[-1]) / 16))))))
    bits = np.zeros((len(order), words), np.uint64)
    for row, i in enumerate(order):
        at = sets[i] % np.uint64(words * 64)
        odd, count = np.unique(at, return_counts=True)
        odd = odd[count % 2 == 1]
        np.bitwise_or.at(bits[row], (odd >> np.uint64(6)).astype(np.int64),
                         np.uint64(1) << (odd & np.uint64(63)))
    group = np.arange(len(order))
    links = []
    for a in range(len(order) - 1):
        end = np.searchsorted(sizes, sizes[a] * 100 // PERCENT, side="right")
        others = np.arange(a + 1, end)
        others = others[group[others] != group[a]]
        if not len(others):
            continue
        apart = np.bitwise_count(bits[others] ^ bits[a]).sum(axis=1, dtype=np.int64)
        allowed = (sizes[others] + sizes[a]) * (100 - PERCENT) // (100 + PERCENT)
        first = sets[order[a]]
        for b in others[apart <= allowed]:
            if group[b] == group[a]:
                continue
            second = sets[order[b]]
            spot = np.minimum(np.searchsorted(second, first), len(second) - 1)
            common = int((second[spot] == first).sum())
            if 100 * common >= PERCENT * (len(first) + len(second) - common):
                links.append((order[a], order[b]))
                group[group == group[b]] = group[a]
    return links


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    ids = block["rep"].to_numpy()
    pairs = linked_pairs([shingle_set(t) for t in block["text"]])
    return pd.DataFrame({"a": [ids[a] for a, _ in pairs], "b": [ids[b] for _, b in pairs]},
                        dtype="int64")


def _met_in_cells(classes: DataFrame) -> DataFrame:
    """The documents that share a filed key, under the smallest document of the key.

    A key that very many documents file would put them all into one task of the
    window.  A sample of the documents shows the fullest such keys; their smallest
    document comes from an aggregation and is sent to the documents instead.  The
    sample only chooses the way: both ways find every document of a key.
    """
    filed = classes.select("rep", "n_shingles", F.explode("keys").alias("key"))
    full = stored(filed.where(F.pmod(F.xxhash64("rep"), F.lit(FULL_SAMPLE)) == 0)
                  .groupBy("key").count().where(F.col("count") >= FULL_COUNT)
                  .orderBy(F.desc("count"), "key").limit(FULL_KEYS).select("key"), "full-cells")
    firsts = stored(filed.join(F.broadcast(full), "key").groupBy("key")
                    .agg(F.min("rep").alias("leader")), "full-cell-leaders")
    same_key = Window.partitionBy("key")
    others = (filed.join(F.broadcast(full), "key", "left_anti")
              .withColumn("leader", F.min("rep").over(same_key))
              .withColumn("last", F.max("rep").over(same_key)).where("leader < last"))
    columns = ["leader", "rep", "n_shingles"]
    return (others.select(*columns)
            .unionByName(filed.join(F.broadcast(firsts), "key").select(*columns))
            .groupBy("leader", "rep").agg(F.first("n_shingles").alias("n_shingles")))


def comparison_blocks(members: DataFrame) -> DataFrame:
    """Deal groups too large for one task into blocks; every two blocks meet once.

    Only the sizes of these few groups are joined, so Spark sends them to the
    members instead of gathering a large group in one task.
    """
    weight = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS))
    large = stored(members.groupBy("leader").agg(weight.cast("int").alias("split"))
                   .where("split > 1"), "large-groups")
    met = members.join(large, "leader", "left").withColumn(
        "blocks", F.coalesce("split", F.lit(1))).withColumn(
        "own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.where((F.col("blocks") == 1) | (F.col("own") != F.col("other"))).select(
        "leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Number of shingles and near-duplicate group of every document.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that is
    reachable over links, itself included.  A link joins two documents whose sets
    of 5-word shingles have a Jaccard similarity of 0.8 or more.  Null and empty
    texts have no shingles and link with nothing.  Rows without a doc_id get no
    component; rows that repeat a doc_id are parts of one node.  Columns other
    than doc_id and text are ignored.
    """
    known = stored(sketches(docs), "parity-sketches")
    prints = ["print_a", "print_b", "n_shingles"]
    classes = stored(known.where("n_shingles > 0 and doc_id is not null").groupBy(*prints)
                     .agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys")),
                     "shingle-classes")
    members = stored(_met_in_cells(classes), "sketch-groups")
    blocks = comparison_blocks(members)
    if blocks.count() <= BROADCAST_IDS:  # a member of a split group is in many blocks
        blocks = F.broadcast(blocks)
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), whole_text().alias("text"))
    links = texts.join(blocks, "rep").groupBy("leader", "i", "j").applyInPandas(
        _compare, "a long, b long")
    found = connected_components(links, "a", "b", "rep", "component")
    labels = classes.select("rep", *prints).join(found, "rep", "left").select(
        *prints, F.coalesce("component", "rep").alias("_component"))
    return known.drop("keys").join(labels, prints, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that are first in their near-duplicate group, all columns kept.

    Rows without a doc_id stay.
    """
    dropped_id = unused_name(docs, "dropped_id")
    dropped = near_duplicate_groups(docs).where("component_id <> doc_id").select(
        F.col("doc_id").alias(dropped_id)).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col(dropped_id), "left_anti")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and near-duplicate group."""
    return near_duplicate_groups(read(spark, root, "documents"))
