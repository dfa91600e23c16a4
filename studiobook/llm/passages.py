"""Repeated passages: MinHash banding of content-defined paragraphs.

A passage that was pasted into other texts rarely starts or ends where their
lines do, so paragraphs are cut by content: before every word whose hash is the
smallest among its neighbours.  A copied passage is then cut at the same words
wherever it stands, and one of 50 words nearly always holds a whole paragraph.
Paragraphs with equal shingles form a class; MinHash bands bring classes together
that may be similar, exact Jaccard similarity decides, and connected components of
the links say which occurrences repeat the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studiobook.llm.near_duplicates import comparison_blocks, linked_pairs
from studiobook.llm.shingles import POSITION_FACTORS, SHINGLE_WORDS, mixed, shingle_set, word_hashes
from studiobook.llm.tables import read, stored, whole_text
from studiobook.operators.components import connected_components

#: A border has the smallest hash among so many words on either side.
REACH = 6
#: Bands and rows: paragraphs with a similarity of 0.8 share a band in 98 % of cases.
BANDS, ROWS = 4, 2
#: Two paragraphs link from this Jaccard similarity on.
SIMILAR = 0.8
#: Paragraphs count as repeated where so many words in a row are; lines that many
#: texts share by custom, such as licence notes, are shorter.
PASSAGE_WORDS = 16
#: Around a shorter run of repeated paragraphs, stretches of so many words are compared, each
#: starting so many words before the last; a common run of 50 words always holds one of them.
STRETCH_WORDS, STRETCH_STEP = 43, 8
#: Up to this many paragraphs are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
_TOP = np.uint64(2 ** 64 - 1)


def borders(words: np.ndarray) -> np.ndarray:
    """The first word of every paragraph; a run of equal words is never cut."""
    padded = np.concatenate([np.full(REACH, _TOP), words, np.full(REACH, _TOP)])
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)
    least = (words == around.min(axis=1)) & (words < around[:, :REACH].min(axis=1))
    least[:1] = True
    return np.flatnonzero(least)


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends (in words), prints and band keys of a text's paragraphs.

    Paragraphs shorter than one shingle are left out.
    """
    words = word_hashes(text)
    if len(words) < SHINGLE_WORDS:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros((0, BANDS), np.int64)
    starts = borders(words)
    ends = np.r_[starts[1:], len(words)]
    whole = ends - starts >= SHINGLE_WORDS
    total = np.full(len(words), SHINGLE_WORDS, np.uint64)
    for i in range(SHINGLE_WORDS):
        total[:len(words) - i] += words[i:] * POSITION_FACTORS[i]
    shingles = mixed(total)
    crossing = np.arange(len(words)) > np.repeat(ends - SHINGLE_WORDS, ends - starts)
    prints = np.add.reduceat(np.where(crossing, np.uint64(0), mixed(shingles)), starts)
    keys = []
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, np.uint64)
        for row in range(ROWS):
            salt = np.uint64((band * ROWS + row + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
            key = mixed(key + np.minimum.reduceat(
                np.where(crossing, _TOP, mixed(shingles ^ salt)), starts))
        keys.append(key)
    return (starts[whole], ends[whole], prints[whole].view(np.int64),
            np.stack(keys, axis=1)[whole].view(np.int64))


def _paragraph_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [paragraphs(t.as_py()) for t in part.column("text")]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            first, last, prints, keys = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(prints),
                 *[pa.array(np.ascontiguousarray(keys[:, b])) for b in range(BANDS)]],
                ["doc_id", "first_word", "end_word", "print", *[f"band{b}" for b in range(BANDS)]])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _shingles_of(texts: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
    """The shingle set of a stretch of words."""
    def cut(text: str, a: int, b: int) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").split()[a:b]
        return shingle_set(b" ".join(words).decode("utf-8", "surrogatepass")).view(np.int64)
    return pd.Series([cut(*x) for x in zip(texts, first, end, strict=True)])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside every group of rows sorted by group; a group may span batches."""
    def links(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids = rows.column("rep").to_numpy()
        lists = rows.column("s").combine_chunks()
        ends = lists.offsets.to_numpy()
        shingles = lists.values.to_numpy().view(np.uint64)
        found = []
        for a, b in pairwise(starts):
            sets = [shingles[ends[i]:ends[i + 1]] for i in range(a, b)]
            if b - a > 2 or SIMILAR * max(map(len, sets)) <= min(map(len, sets)):
                found += [(ids[a + x], ids[a + y]) for x, y in linked_pairs(sets)]
        both = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["leader", "print"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        group = np.stack([rows.column(c).to_numpy() for c in ("leader", "i", "j")])
        starts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0)])
        yield links(rows, starts)
        waiting = rows.slice(starts[-1])
    if waiting is not None:
        yield links(waiting, np.array([0, waiting.num_rows]))


def _similar_classes(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between paragraph classes that are similar but not equal.

    All classes that share a band meet in the group of the smallest of them, where
    each is compared with every other; only links leave the task.
    """
    banded = classes.select("print", F.explode(F.array(
        *[F.col(f"band{b}") for b in range(BANDS)])).alias("key"))
    same = Window.partitionBy("key")
    members = stored(banded.withColumn("leader", F.min("print").over(same))
                     .withColumn("last", F.max("print").over(same)).where("leader < last")
                     .select("leader", F.col("print").alias("rep")).distinct(), "band-groups")
    ends = members.select(F.col("rep").alias("print")).distinct()
    places = stored(classes.join(ends, "print").select("print", "at.*", "end_word"), "band-places")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    sets = stored(texts.join(places, "doc_id").select(
        F.col("print").alias("rep"), _shingles_of("text", "first_word", "end_word").alias("s"))
        .dropDuplicates(["rep"]), "band-sets")
    # Paragraphs have few shingles, so their number alone says how large a group is.
    blocks = comparison_blocks(members.withColumn("n_shingles", F.lit(0)))
    return blocks.join(sets, "rep").repartition("leader", "i", "j") \
        .sortWithinPartitions("leader", "i", "j").mapInArrow(_compare_groups, "leader long, print long")


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the stretches that overlap the given paragraphs of every text."""
    for batch in batches:
        owners, firsts, hashes = [], [], []
        for owner, (text, places) in enumerate(zip(batch.column("text"), batch.column("firsts"), strict=True)):
            words = text.as_py().encode("utf-8", "surrogatepass").lower().split()
            for first in places.as_py():
                for at in range(first, first - STRETCH_WORDS, -STRETCH_STEP):
                    if 0 <= at <= len(words) - STRETCH_WORDS:
                        owners.append(owner)
                        firsts.append(first)
                        hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words[at:at + STRETCH_WORDS])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(firsts, pa.int32()),
             pa.array(np.array(hashes, np.uint64).view(np.int64))], ["doc_id", "first_word", "stretch"])


def _in_common_runs(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Those paragraphs of ``hits`` around which a long run of words is common to documents.

    The ends of a pasted passage lie inside paragraphs that differ, so a short passage may
    hold few words in whole paragraphs; the words around them tell it from a customary line.
    ``low`` becomes the smallest document that shares the run.
    """
    places = hits.groupBy("doc_id").agg(F.collect_set("first_word").alias("firsts"))
    if hits.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    around = stored(texts.join(places, "doc_id").select("doc_id", "text", "firsts").mapInArrow(
        _stretch_batches, "doc_id long, first_word int, stretch long"), "stretches")
    common = around.groupBy("stretch").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
        .where("low < high").select("stretch", "low")
    runs = around.join(common, "stretch").groupBy("doc_id", "first_word").agg(F.min("low").alias("low"))
    return hits.drop("low").join(runs, ["doc_id", "first_word"]).select(*hits.columns)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every occurrence of a passage that more than one document holds, by paragraphs.

    Returns doc_id, first_word and end_word (the stretch of words, counted from 0,
    end exclusive), passage (an id that all occurrences of similar paragraphs
    share), keep_doc_id (the smallest doc_id among them) and kept, which is true
    for occurrences in that document.  Texts are read whole; null and empty texts
    and texts of fewer than five words have no paragraphs.  Rows without a doc_id
    are left out, rows that repeat a doc_id are one document, and other columns
    are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    bands = [f"band{b}" for b in range(BANDS)]
    found = stored(texts.mapInArrow(
        _paragraph_batches, "doc_id long, first_word int, end_word int, print long, "
        + ", ".join(f"{b} long" for b in bands)), "paragraphs")
    classes = stored(
        found.groupBy("print").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
            F.min(F.struct("doc_id", "first_word", "end_word")).alias("place"),
            *[F.first(b).alias(b) for b in bands])
        .select("print", "low", "high", F.struct("place.doc_id", "place.first_word").alias("at"),
                F.col("place.end_word").alias("end_word"), *bands), "paragraph-classes")
    links = stored(_similar_classes(texts, classes), "passage-links")
    linked = connected_components(links, "leader", "print", "print", "component")
    joined = classes.select("print", "low", "high").join(linked, "print", "left").select(
        "print", "low", "high", F.coalesce("component", "print").alias("passage"))
    alone = joined.where("passage = print and low < high").select("print", "passage", "low")
    groups = joined.join(linked.select(F.col("component").alias("passage")).distinct(),
                         "passage", "left_semi")
    spread = groups.groupBy("passage").agg(F.min("low").alias("low"), F.max("high").alias("high")) \
        .where("low < high").select("passage", "low")
    repeated = groups.select("print", "passage").join(spread, "passage").select(
        "print", "passage", "low").unionByName(alone).distinct()
    hits = found.select("doc_id", "first_word", "end_word", "print").join(repeated, "print")
    in_text = Window.partitionBy("doc_id").orderBy("first_word")
    gap = F.coalesce(F.lag("end_word").over(in_text) != F.col("first_word"), F.lit(True))
    run = Window.partitionBy("doc_id", "run")
    runs = stored(
        hits.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_text))
        .withColumn("words", F.sum(F.col("end_word") - F.col("first_word")).over(run))
        .select("doc_id", "first_word", "end_word", "passage", "low", "words"), "repeated-runs")
    long_enough = F.col("words") >= PASSAGE_WORDS
    return (runs.where(long_enough).unionByName(_in_common_runs(texts, runs.where(~long_enough)))
            .select("doc_id", "first_word", "end_word", "passage", F.col("low").alias("keep_doc_id"),
                    (F.col("doc_id") == F.col("low")).alias("kept")))


def passages(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a passage that repeats across documents."""
    return repeated_passages(read(spark, root, "documents"))
