"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample and every vector is filed in one
leaf of each tree. A query visits the leaves of the whole forest in the order
of their cost: how far the query lies on the wrong side of the planes passed.
The costs of all leaves are computed and sorted, which gives the order in which
a priority queue of open branches would reach them. The vectors in the first
leaves are then ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table

NEIGHBOURS = 20
#: Vectors the trees are fitted on at most; a leaf holds about LEAF_ROWS of them.
FIT_ROWS, LEAF_ROWS = 20_000, 32
TREES = 4
#: Part of the forest's leaves that a query visits.
VISITED = 0.35
#: Leaves are packed into shards of about so many vectors, and a larger leaf is dealt over several.
SHARD_ROWS = 20_000
CHUNK_QUERIES = 256


class Forest(NamedTuple):
    """Complete trees of one depth: ``normals`` and ``offsets`` hold the plane of each node, tree by tree."""

    depth: int
    normals: np.ndarray
    offsets: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.normals) << self.depth

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, seed: int = 0) -> Forest:
        """Each plane is square to the line through two random rows of its node and halves the node."""
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.log2(max(len(rows), 1) / LEAF_ROWS)))
        normals, offsets = np.zeros((trees, (1 << depth) - 1, rows.shape[1])), np.zeros((trees, (1 << depth) - 1))
        for tree in range(trees):
            node = np.zeros(len(rows), np.int64)
            for k in range((1 << depth) - 1):
                inside = np.flatnonzero(node == k)
                normal = np.subtract(*rows[rng.choice(inside, 2)]) if len(inside) else np.zeros(rows.shape[1])
                if not normal.any():
                    normal = rng.normal(size=rows.shape[1])
                normal = normal / np.linalg.norm(normal)
                side = rows[inside] @ normal
                normals[tree, k], offsets[tree, k] = normal, np.median(side) if len(inside) else 0
                node[inside] = 2 * k + 1 + (side > offsets[tree, k])
        return cls(depth, normals, offsets)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree; leaves are numbered through the forest."""
        out = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets, strict=True)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", rows, normals[node]) > offsets[node])
            out.append(node - (1 << self.depth) + 1 + (tree << self.depth))
        return np.stack(out, axis=1)

    def visit(self, queries: np.ndarray, visited: float) -> np.ndarray:
        """The leaves each query reaches first.

        A branch costs the squared distances to all planes that the query is
        on the wrong side of. Costs only grow downwards, so the first leaves
        a shared priority queue yields are the cheapest of the whole forest.
        """
        costs = []
        for normals, offsets in zip(self.normals, self.offsets, strict=True):
            distance = queries @ normals.T - offsets
            cost = np.zeros((len(queries), 1))
            for level in range(self.depth):
                d = distance[:, (1 << level) - 1:(2 << level) - 1]
                cost = np.stack([cost + np.where(d > 0, d, 0)**2, cost + np.where(d > 0, 0, d)**2], axis=2).reshape(len(queries), -1)
            costs.append(cost)
        first = max(len(self.normals), int(np.ceil(visited * self.leaves)))
        return np.argsort(np.concatenate(costs, axis=1), axis=1, kind="stable")[:, :first]


def best_matches(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of ``rows`` for each query, itself left out: positions of queries, ids and scores."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    # Matrix products round differently from place to place, so near ties go on to the exact score.
    query, row = np.nonzero((rough >= least[:, None] - 1e-9 * np.abs(np.nan_to_num(least, neginf=0))[:, None] - 1e-12) & (rough > -np.inf))
    score = np.einsum("ij,ij->i", queries[query], rows[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[row[place < k]], score[place < k]


def _usable(vector: Column) -> Column:
    numbers = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(numbers & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS,
                       trees: int = TREES, visited: float = VISITED, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The ``k`` nearest vectors found for each query by inner product: ``query_id``, ``rank``, the id and ``score``.

    Queries are the rows where ``is_query`` holds; all other rows and the
    other queries are candidates. Ties go to the smaller id, and a query with
    fewer candidates gets them all. Rows without an id, and vectors that are
    null, zero, of another length than most, or hold null or non-finite
    numbers take no part. A repeated id counts once, with its best score.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = F.size("vector")
    usual, norm = rows.agg(F.mode(length, True), F.max(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))).first()
    kind = f"query_id {dict(vectors.dtypes)[id_col]}, id {dict(vectors.dtypes)[id_col]}, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], kind).select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_col), "score")
    rows = rows.filter(length == usual)

    def raised(matrix: np.ndarray) -> np.ndarray:
        # One more dimension gives all rows the same length, so the largest inner product is the smallest distance.
        return np.column_stack([matrix, np.sqrt(np.maximum(norm - (matrix**2).sum(axis=1), 0))])

    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(fit_rows).toArrow()["vector"].combine_chunks()
    forest = vectors.sparkSession.sparkContext.broadcast(Forest.fit(raised(_matrix(sample)), trees))

    @arrow_udf("array<bigint>")
    def file(batch: pa.Array) -> pa.Array:
        return pa.array(list(forest.value.file(raised(_matrix(batch)))), pa.list_(pa.int64()))

    filed = rows.withColumn("leaves", file("vector"))
    sizes = np.zeros(forest.value.leaves, np.int64)
    for leaf, n in filed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = n
    parts = np.maximum(-(-sizes // SHARD_ROWS), 1)
    first_shard = np.cumsum(np.where(parts > 1, 0, sizes)) // SHARD_ROWS
    # Leaves larger than a shard get shards of their own behind those that hold several leaves.
    first_shard = np.where(parts > 1, first_shard[-1] + 1 + np.cumsum(np.where(parts > 1, parts, 0)) - parts, first_shard)

    @arrow_udf("array<struct<shard:bigint,leaf:bigint>>")
    def place(leaves: pa.Array, spread: pa.Array) -> pa.Array:
        leaf = np.array(leaves.to_pylist()).reshape(len(leaves), trees)
        shard = first_shard[leaf] + spread.to_numpy()[:, None] % parts[leaf]
        return pa.array([[{"shard": s, "leaf": v} for s, v in zip(*pair, strict=True)] for pair in zip(shard.tolist(), leaf.tolist(), strict=True)],
                        pa.list_(pa.struct([("shard", pa.int64()), ("leaf", pa.int64())])))

    @arrow_udf("array<struct<shard:bigint,leaves:array<bigint>>>")
    def visit(batch: pa.Array) -> pa.Array:
        queries = _matrix(batch)
        out = []
        for leaves in forest.value.visit(np.column_stack([queries, np.zeros(len(queries))]), visited):
            shard = np.repeat(first_shard[leaves], parts[leaves])
            shard += np.arange(len(shard)) - np.repeat(np.cumsum(parts[leaves]) - parts[leaves], parts[leaves])
            order = np.argsort(shard, kind="stable")
            wanted = np.repeat(leaves, parts[leaves])[order]
            starts = np.unique(shard[order], return_index=True)
            out.append([{"shard": s, "leaves": w} for s, w in zip(starts[0], np.split(wanted, starts[1][1:]), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("shard", pa.int64()), ("leaves", pa.list_(pa.int64()))])))

    candidates = filed.select("id", "vector", F.explode(place("leaves", F.abs(F.xxhash64("id") % (1 << 40)))).alias("at")).select(
        F.col("at.shard").alias("shard"), F.lit(False).alias("asks"), "id", "vector", F.array("at.leaf").alias("leaves"))
    queries = rows.filter("asks").select("id", "vector", F.explode(visit("vector")).alias("at")).select(
        F.col("at.shard").alias("shard"), F.lit(True).alias("asks"), "id", "vector", F.col("at.leaves").alias("leaves"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a shard come first and stay in memory; its queries pass by in chunks."""
        shard, held, index = None, [], None
        for batch in batches:
            shards, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)], strict=True):
                if shards[a] != shard:
                    shard, held, index = shards[a], [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append(part)
                    continue
                if index is None:
                    index = _by_leaf(held)
                for at in range(0, part.num_rows, CHUNK_QUERIES):
                    yield from _answers(part.slice(at, CHUNK_QUERIES), index)

    def _by_leaf(held: list[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        if not held:
            return {}
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        leaf, ids, matrix = table["leaves"].flatten().to_numpy(), table["id"].to_numpy(), _matrix(table["vector"])
        order = np.argsort(leaf, kind="stable")
        values, starts = np.unique(leaf[order], return_index=True)
        return {int(v): (ids[i], matrix[i]) for v, i in zip(values, np.split(order, starts[1:]), strict=True)}

    def _answers(part: pa.RecordBatch, index: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        ids, matrix, wanted = part["id"].to_numpy(), _matrix(part["vector"]), part["leaves"]
        owner = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy())
        leaves = wanted.flatten().to_numpy()
        found = []
        for leaf in np.unique(leaves):
            if int(leaf) in index:
                who = owner[leaves == leaf]
                query, near, score = best_matches(*index[int(leaf)], ids[who], matrix[who], k)
                found.append((who[query], near, score))
        if found:
            query, near, score = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((near, -score, query))
            query, near, score = query[order], near[order], score[order]
            # The same vector comes from several trees; its copies are neighbours here.
            again = np.concatenate([[False], (query[1:] == query[:-1]) & (near[1:] == near[:-1])])
            query, near, score = query[~again], near[~again], score[~again]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[best]]), pa.array(near[best]), pa.array(score[best])], ["query_id", "id", "score"])

    met = candidates.unionByName(queries).repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(search, kind)
    best = met.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
