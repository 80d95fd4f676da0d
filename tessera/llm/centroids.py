"""Exact k-means whose comparisons are mostly settled by n-simplex projection.

A few pivots span a simplex. A vector's distances to the pivots place it as one more apex of
that simplex, a point of few dimensions, and the apexes of two vectors bound the distance
between them from below and above (Connor, Vadicamo and others, 2017). Pivots stay the same,
so every vector's apex is computed once and stored. In each round the bounds leave one or a
few centroids to a vector, and only these are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, summed, whole_vectors
from tessera.session import fresh_work_dir

# A pivot nearer than this share of its distances to the others' span adds nothing but noise.
FLATTEST = 1e-2
# Rounding moves an apex by less than this share of the vector's distance to the first pivot.
SLACK = 1e-5


class Simplex:
    """The simplex of some pivots, which gives vectors their apexes."""

    def __init__(self, pivots: np.ndarray):
        """Pivots that lie in the others' span, repeated ones too, are left out."""
        self.pivots, self.edges = pivots[:1], np.empty((0, 0))
        for pivot in pivots[1:]:
            # The pivot's own apex over the simplex so far is the next row of edges.
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > FLATTEST * np.sqrt((apex ** 2).sum()):
                size = len(self.edges)
                edges = np.zeros((size + 1, size + 1))
                edges[:size, :size], edges[size] = self.edges, apex
                self.pivots, self.edges = np.vstack([self.pivots, pivot]), edges

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A row per vector: its place along the simplex, and last its height above it."""
        squares = np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], axis=1).astype(float)
        sides = (self.edges ** 2).sum(1)
        along = (squares[:, :1] + sides - squares[:, 1:]) / 2
        along = np.linalg.solve(self.edges, along.T).T if len(sides) else along
        height = np.sqrt(np.maximum(squares[:, 0] - (along ** 2).sum(1), 0))
        return np.column_stack([along, height])


def nearest_centroids(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
                      centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's nearest centroid, the lowest number of equals, and which centroids were compared."""
    along = np.stack([((apexes[:, :-1] - centre[:-1]) ** 2).sum(1) for centre in centres], axis=1)
    height, heights = apexes[:, -1:], centres[:, -1]
    lower, upper = np.sqrt(along + (height - heights) ** 2), np.sqrt(along + (height + heights) ** 2)
    slack = SLACK * (np.sqrt((apexes ** 2).sum(1))[:, None] + np.sqrt((centres ** 2).sum(1)))
    open_ = lower - slack <= (upper + slack).min(1, keepdims=True)
    cluster, square = open_.argmax(1), np.full(len(vectors), np.iinfo(np.int64).max)
    compared = open_ & (open_.sum(1, keepdims=True) > 1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(compared[:, number])
        found = ((vectors[rows] - centroid) ** 2).sum(1)
        better = found < square[rows]
        cluster[rows[better]], square[rows[better]] = number, found[better]
    return cluster, compared


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64,
                    scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """One row per vector: vec_id, cluster and distance (squared); and the final centroids.

    ``vectors`` has vec_id and embedding; other columns are not read. Components count as
    floor(scale * x). Centroids start as the vectors whose ``seed:vec_id`` has the smallest
    SHA-256 digests (equal ones by components, null ids last). Each round assigns all vectors
    and moves every used centroid to the floored mean of its vectors.

    Rows without a readable vector of ``width`` components are dropped. Rows with the same
    vec_id are assigned each on their own. With fewer vectors than ``clusters`` there are
    fewer centroids. Whole numbers and apexes are kept in the shared checkpoint folder.
    """
    spark, folder = vectors.sparkSession, fresh_work_dir(vectors.sparkSession, "centroids")
    whole = whole_vectors(vectors, scale, "vec_id").where(F.size("values") == width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(digest), "values").limit(clusters).select("values").collect()
    centroids = np.array([row["values"] for row in first], np.int64).reshape(-1, width)
    simplex = Simplex(centroids) if first else None

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(matrix(batch["values"]))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.float64()))],
                                             ["vec_id", "values", "apex"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    whole.mapInArrow(project, f"vec_id {kind}, values array<int>, apex array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return matrix(batch["values"]), batch["apex"].flatten().to_numpy().reshape(batch.num_rows, -1)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        values, apexes = read(batch)
        cluster, _ = nearest_centroids(values, apexes, centroids, simplex.apexes(centroids))
        np.add.at(total, cluster, np.insert(values, 0, 1, axis=1))

    for _ in range(rounds if first else 0):
        total = summed(stored.select("values", "apex"), (len(first), 1 + width), add)
        centroids = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, apexes = read(batch)
            cluster, _ = nearest_centroids(values, apexes, centroids, simplex.apexes(centroids))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(((values - centroids[cluster]) ** 2).sum(1))],
                ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The assigned vectors with cluster_inertia, inertia and their centroid's SHA-256 digest.

    Inertia is the squared distance summed over a cluster, or over all vectors.
    """
    totals = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    own = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select("*", own([totals.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
                           F.lit(sum(totals.values())).cast("bigint").alias("inertia"),
                           own(digests, "string").alias("centroid_sha256"))
