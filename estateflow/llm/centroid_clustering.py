"""Groups vectors around centroids, in whole numbers.

Comparing a vector with every centroid is dear for long vectors, so most
centroids are ruled out first. The distances of each vector to a few pivots
are computed once and stored as coordinates: the pivots span the base of a
simplex, and the vector is its apex, with a place above the base and a height.
Two apexes are at least as far apart as if they stood on the same side of the
base, and at most as far as on opposite sides. Centroids whose least distance
exceeds the greatest distance of another are out; the rest are compared
exactly. The centroids of one round serve as pivots of the next ones, until
they have moved so far that the bounds rule out too little.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.llm.inputs import read_table
from estateflow.session import materialize

CLUSTERS, ROUNDS = 8, 10
DIMENSIONS, SCALE = 64, 1024
SEED = "3"
#: Part of all pairs of vectors and centroids that may need an exact comparison before the pivots move.
COMPARED = 0.5


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The exact squared distance of each of ``rows`` to each of ``others``, all of whole numbers."""
    return (rows * rows).sum(axis=1)[:, None] - 2 * (rows @ others.T) + (others * others).sum(axis=1)


class Simplex(NamedTuple):
    """Pivots, the lengths of the edges from the first to the others, and what turns distances into places on the base."""

    pivots: np.ndarray
    edges: np.ndarray
    axes: np.ndarray

    @classmethod
    def over(cls, pivots: np.ndarray) -> Simplex:
        edges = (pivots[1:] - pivots[0]).astype(np.float64)
        if not edges.any():
            return cls(pivots, (edges**2).sum(axis=1), np.zeros((len(edges), 0)))
        left, size, _ = np.linalg.svd(edges, full_matrices=False)
        # Leaving out a direction in which the pivots hardly differ only moves it from the place to the height.
        real = size > 1e-3 * size[0]
        return cls(pivots, (edges**2).sum(axis=1), left[:, real] / size[real])

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Place and height of each row, worked out from its distances to the pivots."""
        squared = squared_distances(rows, self.pivots).astype(np.float64)
        place = (squared[:, :1] - squared[:, 1:] + self.edges) / 2 @ self.axes
        return np.column_stack([place, np.sqrt(np.maximum(squared[:, 0] - (place**2).sum(axis=1), 0))])


def nearest_centroids(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each row (the first of equals), its squared distance, and the number of exact comparisons.

    ``apexes`` and ``centres`` are the simplex coordinates of rows and centroids.
    """
    apart = ((apexes[:, None, :-1] - centres[:, :-1])**2).sum(axis=2)
    least, most = apart + (apexes[:, -1:] - centres[:, -1])**2, apart + (apexes[:, -1:] + centres[:, -1])**2
    # Far more than the rounding errors of the coordinates.
    slack = 1e-6 * ((apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1))
    row, centroid = np.nonzero(least - slack <= (most + slack).min(axis=1, keepdims=True))
    distance = np.full(least.shape, np.iinfo(np.int64).max)
    distance[row, centroid] = ((rows[row] - centroids[centroid])**2).sum(axis=1)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(rows)), nearest], len(row)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """The usable vectors as ``id`` and ``vector``, each component times ``scale`` and rounded down."""
    # Within this limit squared distances fit 64 bits.
    limit = float(int((2**60 / dimensions)**0.5))
    numbers = F.transform(F.col(vector_col), lambda v: v.cast("double") * scale)
    fits = (F.size(vector_col) == dimensions) & F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= limit))
    return vectors.filter(F.coalesce(fits, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(numbers, lambda v: F.floor(v).cast("int")).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).astype(np.int64 if pa.types.is_integer(vectors.type.value_type) else np.float64)


def _with_apexes(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their simplex coordinates, written once for the rounds that read them."""
    simplex = Simplex.over(pivots)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["vector"])) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(list(apexes), pa.list_(pa.float64()))], ["id", "vector", "apex"])

    return materialize(rows.select("id", "vector").mapInArrow(add, f"id {dict(rows.dtypes)['id']}, vector array<int>, apex array<double>"))


def _totals(rows: DataFrame, simplex: Simplex, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """One pass over the vectors: for each centroid the sum and number of its vectors and their distances; and the exact comparisons."""
    centres, (k, dimensions) = simplex.apexes(centroids), centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last columns hold the number of vectors, their distances and the comparisons.
        total = np.zeros((k, dimensions + 3), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"])
                nearest, distance, compared = nearest_centroids(vectors, _matrix(batch["apex"]), centroids, centres)
                member = (nearest == np.arange(k)[:, None]).astype(np.int64)
                total[:, :-1] += member @ np.column_stack([vectors, np.ones_like(distance), distance])
                total[0, -1] += compared
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    total = np.zeros(k * (dimensions + 3), np.int64)
    # One number for each component of each centroid.
    for at, value in rows.select("vector", "apex").mapInArrow(add, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect():
        total[at] = value
    total = total.reshape(k, -1)
    return total[:, :dimensions], total[:, -3], total[:, -2], int(total[0, -1])


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: str = SEED) -> DataFrame:
    """Each vector's id with its ``cluster``, the squared ``distance`` to its ``centroid``, and the sums of distances in its cluster (``cluster_inertia``) and in all (``inertia``).

    Components are multiplied by ``scale`` and rounded down; from there on all
    numbers are whole and exact, so reruns agree on any cluster. The vectors
    whose id has the smallest SHA-256 after ``seed`` and a colon are the first
    centroids. Each round moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays. Ties go to the smaller number.

    Vectors that are null, of another length, hold null or non-finite numbers,
    or numbers too large for 64-bit distances are left out. Repeated rows each
    count. Fewer vectors than ``clusters`` give fewer centroids; rows without
    an id are clustered, but begin no cluster unless others are lacking. Other
    columns are not carried along.
    """
    rows = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = [r["vector"] for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]
    id_type = dict(vectors.dtypes)[id_col]
    kind = f"`{id_col}` {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    if not starts:
        return vectors.sparkSession.createDataFrame([], kind)
    centroids = np.array(starts, np.int64)
    placed, simplex = _with_apexes(rows, centroids), Simplex.over(centroids)
    for _ in range(rounds):
        sums, counts, _, compared = _totals(placed, simplex, centroids)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        if compared > COMPARED * counts.sum() * len(centroids):
            placed, simplex = _with_apexes(placed, centroids), Simplex.over(centroids)
    inertia, centres = _totals(placed, simplex, centroids)[2], simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, distance, _ = nearest_centroids(_matrix(batch["vector"]), _matrix(batch["apex"]), centroids, centres)
                yield pa.RecordBatch.from_arrays([
                    batch["id"], pa.array(nearest, pa.int32()), pa.array(distance), pa.array(inertia[nearest]),
                    pa.array(np.full(len(nearest), inertia.sum())), pa.array(list(centroids[nearest]), pa.list_(pa.int64()))],
                    [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return placed.mapInArrow(assign, kind)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    return cluster_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
