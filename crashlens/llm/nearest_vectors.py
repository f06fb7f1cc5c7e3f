"""Nearest vectors by inner product through an inverted multi-index.

Both halves of a vector are quantised separately, so two small codebooks span a
fine grid of cells: one cell for each pair of centroids. A query looks at the
pairs in the order of their summed inner products with its halves, which a heap
yields one by one, until the cells it has passed hold enough vectors. The
vectors in these cells are then compared in full and in double precision.

How many are enough is measured: for a sample of queries the true nearest
vectors are found among all, and a query goes as deep as it takes to meet the
share RECALL of them. In data without structure that is most of the index, in
data with clusters a small part.

A query's way ends at one summed product, its depth, and all pairs above it were
passed. So a query is sent once to each shard of the index that holds one of its
cells, with its depth, not once to every cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import small_side, stored
from crashlens.sources.tables import read_table

#: Vectors returned for each query, and the share of the true ones to be met.
BEST = 20
RECALL = 0.97
#: Most vectors that codebooks are fitted on, and most queries tried to find
#: how deep to go.
FIT_VECTORS, TRIALS = 20_000, 200
#: Vectors in a cell on average, and most centroids for each half.
CELL_VECTORS, MOST_CENTROIDS = 100, 256
#: Vectors and queries that one task compares at most.
SHARD_VECTORS, SHARD_QUERIES = 4096, 8192


def centroids(points: np.ndarray, count: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centroids of the points by Lloyd's algorithm; an empty cluster starts
    again at a random point."""
    rng = np.random.default_rng(seed)
    centres = points[rng.permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = closest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None],
                           points[rng.integers(0, len(points), len(centres))])
    return centres


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) / 2 - points @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Codebooks of both halves; for every cell (first x second centroid) its
    number of vectors and the shards that hold them, from ``shard`` on."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None
    shard: np.ndarray | None = None
    shards: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return closest(vectors[:, :half], self.first) * len(self.second) + closest(vectors[:, half:], self.second)

    def products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of the vectors' halves with the centroids."""
        half = self.first.shape[1]
        return vectors[:, :half] @ self.first.T, vectors[:, half:] @ self.second.T

    def fill(self, sizes: np.ndarray) -> None:
        """Deal the cells to shards in their order, large cells to several."""
        self.sizes = sizes
        self.shards = np.maximum(-(-sizes // SHARD_VECTORS), 1)
        self.shard = np.zeros(len(sizes), np.int64)
        at = used = 0
        for cell in np.flatnonzero(sizes):
            if used and used + sizes[cell] > SHARD_VECTORS:
                at, used = at + 1, 0
            self.shard[cell] = at
            used += sizes[cell]
            if self.shards[cell] > 1:
                at, used = at + self.shards[cell], 0

    def visited(self, first: np.ndarray, second: np.ndarray, enough: int) -> tuple[list[int], float]:
        """Non-empty cells by falling sum of a query's products with their two
        centroids, until they hold ``enough`` vectors, and the last sum."""
        a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
        x, y = first[a].tolist(), second[b].tolist()
        heap, out, held, depth = [(-(x[0] + y[0]), 0, 0)], [], 0, np.inf
        while heap and held < enough:
            depth, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(y) + int(b[j])
            if self.sizes[cell]:
                out.append(cell)
                held += int(self.sizes[cell])
            if j + 1 < len(y):
                heapq.heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (-(x[i + 1] + y[0]), i + 1, 0))
        return out, -depth


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _top(products: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``best`` finite entries of each row."""
    if products.shape[1] > best:
        columns = np.argpartition(-products, best - 1, axis=1)[:, :best]
    else:
        columns = np.broadcast_to(np.arange(products.shape[1]), products.shape)
    rows = np.repeat(np.arange(len(products)), columns.shape[1])
    keep = np.isfinite(products[rows, columns.ravel()])
    return rows[keep], columns.ravel()[keep]


def _place(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.cells(_matrix(batch.column("embedding"))) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])
    return run


def _try(shared, best: int):
    """The nearest vectors of each sampled query within a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = shared.value @ _matrix(batch.column("embedding")).T
            query, at = _top(products, best)
            yield pa.RecordBatch.from_pydict({
                "query": query, "cell": batch.column("cell").to_numpy()[at], "score": products[query, at]})
    return run


def _route(shared, enough: int):
    """Each query once for every shard that holds a cell it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if not len(batch):
                continue
            shards, depths = [], []
            for first, second in zip(*index.products(_matrix(batch.column("embedding")))):
                cells, depth = index.visited(first, second, enough)
                shards.append(sorted({s + k for s, n in zip(index.shard[cells].tolist(), index.shards[cells].tolist())
                                      for k in range(n)}))
                depths.append(depth)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(depths, pa.float64()), pa.array(shards, pa.list_(pa.int64()))],
                [*batch.schema.names, "depth", "shards"])
    return run


def _compare(shared, best: int):
    """Full inner products of a shard's vectors with the queries sent to it."""
    def run(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(queries):
            index, x = shared.value, np.stack(entries["embedding"]).astype(np.float64)
            first, second = np.divmod(entries["cell"].to_numpy(), len(index.second))
            for at in range(0, len(queries), 512):
                part = queries.iloc[at:at + 512]
                q = np.stack(part["embedding"]).astype(np.float64)
                a, b = index.products(q)
                seen = a[:, first] + b[:, second] >= part["depth"].to_numpy()[:, None] - 1e-9
                query, found = _top(np.where(seen, q @ x.T, -np.inf), best)
                out.append(pd.DataFrame({"query": part["query"].to_numpy()[query], "ids": entries["ids"].to_numpy()[found],
                                         "score": np.einsum("ij,ij->i", q[query], x[found])}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "ids": [], "score": []})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (the inner product) of the
    ``best`` vectors found for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. A query never finds its own
    id, and only vectors of its own length. Rows with a null id, or whose vector
    is null, empty, zero, or holds a null or non-finite component, take no part.
    Of equal vectors, only as many as can be returned are kept, those with the
    smallest ids, and equal queries are searched once.
    """
    usable = F.expr("vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    order = Window.partitionBy("embedding").orderBy("vec_id")
    entries = stored(
        vectors.where(usable).select("vec_id", "embedding").distinct()
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= best + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "index-vectors")
    asked = stored(queries.where(usable).select("vec_id", "embedding"), "index-asked")
    distinct = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "index-queries")
    hits = None
    for (size,) in sorted(distinct.select(F.size("embedding")).distinct().collect()):
        same = F.size("embedding") == size
        found = _search(entries.where(same), distinct.where(same), best)
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = distinct.select("query", F.array(F.struct(F.lit(0.0).alias("away"), F.col("query").alias("vec_id"))).alias("hits"))
    own = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "query").join(hits, "query")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, best)
    return own.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.away")).alias("score"))


def _search(entries: DataFrame, queries: DataFrame, best: int) -> DataFrame:
    """(query, hits): the nearest vectors of one length, own ones included."""
    share = entries.sparkSession.sparkContext.broadcast
    count = entries.count()
    sample = [r.embedding for r in entries.select("embedding").orderBy(F.xxhash64("embedding")).limit(FIT_VECTORS).collect()]
    if not sample:
        return queries.select("query", F.array().cast("array<struct<away:double,vec_id:long>>").alias("hits")).limit(0)
    points, each = np.array(sample, np.float64), int(np.clip(round((count / CELL_VECTORS) ** 0.5), 1, MOST_CENTROIDS))
    half = points.shape[1] // 2
    index = MultiIndex(centroids(points[:, :half], each), centroids(points[:, half:], each, seed=2))
    ids = dict(entries.dtypes)["ids"]
    of = dict(entries.dtypes)["embedding"]
    placed = stored(entries.mapInArrow(_place(share(index)), f"embedding {of}, ids {ids}, cell int"), "index-placed")
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        sizes[cell] = n
    index.fill(sizes)
    filled = share(index)

    routed = stored(queries.mapInArrow(_route(filled, _enough(index, placed, queries, best)),
                                       f"embedding {of}, query long, depth double, shards array<long>"), "index-routed")
    sent = routed.select("query", "embedding", "depth", F.explode("shards").alias("shard"))
    parts = stored(sent.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_QUERIES).alias("parts")), "index-parts")
    layout = small_side(stored(entries.sparkSession.createDataFrame(
        [(int(c), int(index.shard[c]), int(index.shards[c])) for c in np.flatnonzero(sizes)],
        "cell int, shard long, shards long"), "index-layout"))
    dealt = (placed.join(layout, "cell").withColumn("shard", F.col("shard") + F.pmod(F.xxhash64("embedding"), "shards"))
             .join(small_side(parts), "shard")
             .select("shard", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "cell", "ids", "embedding"))
    sent = sent.join(small_side(parts), "shard").select(
        "shard", F.pmod(F.xxhash64("query"), "parts").alias("part"), "query", "embedding", "depth")
    found = dealt.groupBy("shard", "part").cogroup(sent.groupBy("shard", "part")).applyInPandas(
        _compare(filled, best + 1), f"query long, ids {ids}, score double")
    rows = found.select("query", (-F.col("score")).alias("away"), F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy("away", "vec_id")
    return stored(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= best + 1)
                  .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("away", "vec_id"))).alias("hits")), "index-hits")


def _enough(index: MultiIndex, placed: DataFrame, queries: DataFrame, best: int) -> int:
    """How many vectors a query must pass to meet RECALL of its nearest ones,
    measured on up to TRIALS queries against all vectors."""
    trials = np.array([r.embedding for r in queries.select("embedding").orderBy(
        F.xxhash64("query")).limit(TRIALS).collect()], np.float64)
    near = placed.select("embedding", "cell").mapInArrow(
        _try(placed.sparkSession.sparkContext.broadcast(trials), best + 1), "query long, cell int, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    true = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= best + 1).select("query", "cell").collect()
    first, second = index.products(trials)
    passed = []
    for query in range(len(trials)):
        sums = (first[query][:, None] + second[query]).ravel()
        passed += [int(index.sizes[sums >= sums[r.cell]].sum()) for r in true if r["query"] == query]
    return int(np.quantile(passed, RECALL, method="higher"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
