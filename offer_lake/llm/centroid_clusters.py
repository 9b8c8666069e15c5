"""Exact centroid clustering of integer vectors, with centroids ruled out by n-simplex projection.

The distances of a vector to a few fixed pivots place it at the apex of a
simplex whose base are the pivots.  Between two apexes, the Euclidean distance
is at most the distance of the vectors, and with one apex mirrored at the base
it is at least that distance.  Apexes are computed once and stored beside the
vectors; in each round they leave few centroids for which the exact integer
distance has to be computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offer_lake import session

#: Vector components count in steps of 1 / ``SCALE``.
SCALE = 256
#: Components end here, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Pivots of the projection.
PIVOTS = 16
#: Vectors compared with all centroids at once.
SLICE = 4096


class SimplexProjection:
    """Places vectors by their distances to pivots."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS):
        """Chooses pivots among ``candidates``, each as far as possible from the plane of those before it."""
        points = candidates.astype(float)
        offsets = points - points[0]
        left = (offsets ** 2).sum(axis=1)
        least = 1e-6 * left.max()
        chosen, axes = [0], []
        while len(chosen) < min(pivots, len(points)) and left.max() > least:
            chosen.append(int(left.argmax()))
            axis = offsets[chosen[-1]] - sum((offsets[chosen[-1]] @ a * a for a in axes), np.zeros(points.shape[1]))
            axes.append(axis / np.linalg.norm(axis))
            left = np.maximum(left - (offsets @ axes[-1]) ** 2, 0)
        self.pivots = points[chosen]
        # Corners of the base: each pivot has one coordinate more than the pivot before it.
        self.base = offsets[chosen[1:]] @ np.array(axes).T if axes else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of ``vectors``; the last one is the height above the base."""
        points = vectors.astype(float)
        squared = np.stack([((points - pivot) ** 2).sum(axis=1) for pivot in self.pivots])
        flat = np.linalg.solve(2 * self.base, squared[0] - squared[1:] + (self.base ** 2).sum(axis=1)[:, None]) if len(self.base) else squared[1:]
        height = np.sqrt(np.maximum(squared[0] - (flat ** 2).sum(axis=0), 0))
        return np.vstack([flat, height]).T


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of equals) and the squared distance."""
    flat = sum((apexes[:, i, None] - centroid_apexes[:, i]) ** 2 for i in range(apexes.shape[1] - 1))
    heights, others = apexes[:, -1, None], centroid_apexes[:, -1]
    size = np.sqrt((apexes ** 2).sum(axis=1)).max() + np.sqrt((centroid_apexes ** 2).sum(axis=1)).max()
    lower, upper = np.sqrt(flat + (heights - others) ** 2), np.sqrt(flat + (heights + others) ** 2)
    rows, columns = np.nonzero(lower <= upper.min(axis=1, keepdims=True) + 1e-6 * size + 1e-6)
    distances = np.full(lower.shape, np.iinfo(np.int64).max)
    for at in range(0, len(rows), 8 * SLICE):
        r, c = rows[at:at + 8 * SLICE], columns[at:at + 8 * SLICE]
        difference = vectors[r] - centroids[c]
        distances[r, c] = np.einsum("ij,ij->i", difference, difference)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found]


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """The rows whose ``embedding`` has ``dimensions`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where((F.size("embedding") == dimensions) & finite)


def cluster_vectors(embeddings: DataFrame, first: Column, clusters: int = 40, rounds: int = 5, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``embeddings`` (vec_id, embedding) and their final centroids.

    The DataFrame has (vec_id, cluster, distance), the squared distance to the
    centroid, for every vector with ``dimensions`` finite components; other
    rows are left out.  Components count as whole steps of 1 / 256, rounded
    down.  The ``clusters`` vectors that come first by ``first`` are the first
    centroids.  Every round assigns all vectors to the nearest centroid and
    moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays.  Repeated rows count each time, null ids come back as null,
    and without usable vectors both results are empty.
    """
    spark = embeddings.sparkSession
    session.ensure_checkpoint_dir(spark)
    steps = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = whole_vectors(embeddings, dimensions).select("vec_id", steps.alias("steps"), first.alias("first"))
    start = usable.orderBy("first", "vec_id", "steps").limit(clusters).select("steps").collect()
    if not start:
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = np.array([row.steps for row in start], np.int64)
    projection = SimplexProjection(centroids)

    @F.pandas_udf("vector binary, apex binary")
    def place(steps: pd.Series) -> pd.DataFrame:
        vectors = np.array(steps.tolist(), np.int64).reshape(-1, dimensions)
        return pd.DataFrame({"vector": [v.tobytes() for v in vectors.astype("<i4")], "apex": [a.tobytes() for a in projection.apexes(vectors)]})

    placed = usable.select("vec_id", place("steps").alias("placed")).select("vec_id", "placed.*").checkpoint()

    def assigned(vectors: pd.Series, apexes: pd.Series, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        corners = projection.apexes(centroids)
        for at in range(0, len(vectors), SLICE):
            part = np.frombuffer(b"".join(vectors[at:at + SLICE]), "<i4").reshape(-1, dimensions).astype(np.int64)
            places = np.frombuffer(b"".join(apexes[at:at + SLICE]), float).reshape(len(part), -1)
            yield part, *nearest(part, places, centroids, corners)

    def total(centroids: np.ndarray):
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                for vectors, found, _ in assigned(batch["vector"], batch["apex"], centroids):
                    np.add.at(sums, found, vectors)
                    counts += np.bincount(found, minlength=len(centroids))
            for cluster in np.flatnonzero(counts):
                yield pd.DataFrame({"cluster": cluster, "component": range(dimensions), "total": sums[cluster], "vectors": counts[cluster]})

        return add

    for _ in range(rounds):
        sums = placed.select("vector", "apex").mapInPandas(total(centroids), "cluster int, component int, total long, vectors long")
        moved = centroids.copy()
        for row in sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors")).collect():
            moved[row.cluster, row.component] = int(row.total) // row.vectors
        centroids = moved

    @F.pandas_udf("cluster int, distance long")
    def settle(vectors: pd.Series, apexes: pd.Series) -> pd.DataFrame:
        parts = [(found, distances) for _, found, distances in assigned(vectors, apexes, centroids)]
        found, distances = map(np.concatenate, zip(*parts)) if parts else ([], [])
        return pd.DataFrame({"cluster": found, "distance": distances})

    return placed.select("vec_id", settle("vector", "apex").alias("settled")).select("vec_id", "settled.*"), centroids
