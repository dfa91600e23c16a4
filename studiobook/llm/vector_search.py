"""Exact top-k search by inner product with an M-tree of paged nodes.

Every vector hangs on the nearest of a few pivots.  The vectors of a pivot fill
leaf pages in order of their distance to it; a page stores these parent distances,
its own routing vector and covering radius, and several pages form a node, one row
of the stored index.  A query reads the pages of a node best first.  The triangle
inequality bounds the distance to a page or vector from below, and so its inner
product from above; what can't enter the top k any more is never computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studiobook.llm.tables import read, stored

#: Pivots of the tree, drawn by a hash of the id; only these reach the driver.
PIVOTS = 64
#: Vectors of a leaf page, and pages of a node.
PAGE, NODE_PAGES = 128, 16
#: Queries that are answered together.
QUERY_BLOCK = 256
#: Components become whole numbers: floor(SCALE * x).
SCALE = 1024.0
#: Nodes that one shuffle slot holds, about; each slot gets a copy of every query.
SLOT_NODES = 8


def whole_numbers(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
                  ) -> DataFrame:
    """Ids and scaled whole-number vectors; unusable vectors are left out.

    Null and empty vectors and those with a null or non-finite component can't be
    compared and take no part.
    """
    def unusable(x: Column) -> Column:
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    v = F.col(vector_col)
    return vectors.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & ~F.exists(v, unusable)).select(
        F.col(id_col).cast("long").alias("id"), F.size(v).alias("dim"),
        F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _hang(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Nearest pivot of every vector and the distance to it."""
    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_matrix(batch.column("v"), pivots.shape[1]), pivots)
            nearest = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest.astype(np.int32)),
                 pa.array(apart[np.arange(len(apart)), nearest])], [*batch.schema.names, "pivot", "parent"])

    return points.mapInArrow(hang, "id long, dim int, v array<double>, pivot int, parent double")


def build_tree(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The stored index: one row per node with its vectors in page order.

    Vectors are range partitioned by pivot, parent distance and id, so a pivot on
    which a third of all vectors hang, or a vector that is repeated as often,
    spreads over many tasks; each task cuts its own slice into nodes.
    """
    size = PAGE * NODE_PAGES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, waiting = ["pivot", "ids", "parents", "vectors"], None

        def node(rows: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([rows["pivot"][0].as_py()], pa.int32()),
                pa.array([rows["id"].to_numpy()], pa.list_(pa.int64())),
                pa.array([rows["parent"].to_numpy()], pa.list_(pa.float64())),
                pa.array([_matrix(rows["v"].combine_chunks(), pivots.shape[1]).tobytes()], pa.binary())],
                names)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            pivot = rows["pivot"].to_numpy()
            edges = [0, *np.flatnonzero(np.diff(pivot)) + 1, len(pivot)]
            for a, b in zip(edges, edges[1:], strict=False):
                last = b == len(pivot)
                while b - a > size or (not last and b > a):
                    yield node(rows.slice(a, min(size, b - a)))
                    a = min(a + size, b)
                waiting = rows.slice(a, b - a)
        if waiting is not None and len(waiting):
            yield node(waiting)

    order = ["pivot", "parent", "id"]
    return stored(_hang(points, pivots).repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(cut, "pivot int, ids array<long>, parents array<double>, vectors binary"),
                  "vector-tree")


def search_node(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, pivot: np.ndarray,
                ids: np.ndarray, parents: np.ndarray, vectors: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` ids and scores of every query within one node; -inf fills up.

    ``floor`` is a score that k vectors of the table are known to reach.
    """
    top = np.full((len(queries), k), -np.inf)
    who = np.full((len(queries), k), np.iinfo(np.int64).max)
    norms, squares = (queries ** 2).sum(1), (vectors ** 2).sum(1)
    to_pivot = _distances(queries, pivot[None, :])[:, 0]
    starts = np.arange(0, len(ids), PAGE)
    routing = vectors[starts]
    radius = np.array([_distances(vectors[a:a + PAGE], vectors[a:a + 1]).max() for a in starts])
    near, far = parents[starts], parents[np.minimum(starts + PAGE, len(ids)) - 1]
    ring = np.maximum(near - to_pivot[:, None], to_pivot[:, None] - far)
    apart = np.maximum(np.maximum(ring, _distances(queries, routing) - radius), 0)
    largest = np.maximum.reduceat(squares, starts)
    slack = 1 + 1e-9 * (norms[:, None] + largest)
    bound = (norms[:, None] + largest - apart ** 2) / 2 + slack
    for page in np.argsort(-bound.max(0)):
        open_ = np.flatnonzero(bound[:, page] >= np.maximum(top[:, -1], floor))
        if not len(open_):
            continue
        rows = slice(starts[page], starts[page] + PAGE)
        least = np.abs(to_pivot[open_, None] - parents[rows])
        reach = (norms[open_, None] + squares[rows] - least ** 2) / 2 + slack[open_, page, None]
        needed = np.flatnonzero((reach >= np.maximum(top[open_, -1], floor[open_])[:, None]).any(0))
        if not len(needed):
            continue
        score = queries[open_] @ vectors[rows][needed].T
        found = np.broadcast_to(ids[rows][needed], score.shape)
        score = np.where(found == query_ids[open_, None], -np.inf, score)
        score, found = np.hstack([top[open_], score]), np.hstack([who[open_], found])
        best = np.lexsort((found, -score), axis=1)[:, :k]
        top[open_] = np.take_along_axis(score, best, 1)
        who[open_] = np.take_along_axis(found, best, 1)
    return who, top


def _search(points: DataFrame, queries: DataFrame, dim: int, k: int) -> DataFrame:
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots, pivot_ids = np.array([r["v"] for r in drawn]), np.array([r["id"] for r in drawn])
    tree = build_tree(points, pivots)
    slots = max(1, tree.count() // SLOT_NODES)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {n: batch.column(n)[r] for n in batch.schema.names}
                asked = np.array(row["asked"].values.field("id"))
                q = _matrix(row["asked"].values.field("v"), dim)
                known = np.where(pivot_ids == asked[:, None], -np.inf, q @ pivots.T)
                floor = np.sort(known, 1)[:, -k] if len(pivots) > k else np.full(len(q), -np.inf)
                who, top = search_node(
                    q, asked, floor, pivots[row["pivot"].as_py()], np.array(row["ids"].values),
                    np.array(row["parents"].values),
                    np.frombuffer(row["vectors"].as_py(), np.float64).reshape(-1, dim), k)
                q_at, at = np.nonzero(np.isfinite(top))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[q_at]), pa.array(who[q_at, at]),
                     pa.array(top[q_at, at].astype(np.int64))], ["query_id", "vec_id", "score"])

    blocks = max(1, queries.count() // QUERY_BLOCK)
    asked = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "v")).alias("asked"))
             .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    nodes = tree.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    return nodes.join(asked, "slot").select("pivot", "ids", "parents", "vectors", "asked").mapInArrow(
        answer, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    Queries are the rows of ``vectors`` that ``is_query`` selects; a query is never
    its own answer.  Vectors are scaled to whole numbers, so scores are exact as long
    as they stay below 2 ** 53.  Ties go to the smaller id; fewer than ``k``
    candidates are all returned.  Unusable vectors take no part, vectors are only
    compared with those of the same length, and an empty table gives no rows.
    Returns query_id, rank, vec_id, score.
    """
    points = stored(whole_numbers(vectors, id_col, vector_col), "whole-vectors")
    queries = stored(whole_numbers(vectors.where(is_query), id_col, vector_col), "whole-queries")
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for row in queries.select("dim").distinct().orderBy("dim").collect():
        same = F.col("dim") == row["dim"]
        found = found.unionByName(_search(points.where(same), queries.where(same), row["dim"], k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
