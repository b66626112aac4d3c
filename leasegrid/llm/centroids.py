"""k-means clusters of integer vectors, with nearest centroids found by Orchard's search.

Every centroid has a list of the others by distance. A vector starts at one
centroid and walks along its list; as soon as it meets a closer centroid it goes
on with that one's list. By the triangle inequality no centroid further than
twice the vector's distance from the current one can be closer, so the walk ends
there. Only strictly beyond it: at exactly twice the distance there may be a tie.

All arithmetic is on integers, so results do not depend on how rows are dealt to
tasks. Tasks return one sum per centroid; the vectors themselves stay in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm.store import saved

COMPONENTS = 64
CENTROIDS = 16
ROUNDS = 3
#: Integer steps per unit of a component.
SCALE = 64
#: Larger integer components count as this, so that sums of squares fit in 64 bits.
LARGEST = 1 << 24


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the smaller number on a tie, and its squared distance."""
    apart = np.stack([squares(c, centroids) for c in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    least = squares(points, centroids[0])
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while len(walking):
        walking = walking[place[walking] < len(centroids)]
        other = lists[best[walking], place[walking]]
        # Distances are squared: twice as far is four times the square.
        in_reach = apart[best[walking], other] <= 4 * least[walking]
        walking, other = walking[in_reach], other[in_reach]
        place[walking] += 1
        new = ~seen[walking, other]
        rows, other = walking[new], other[new]
        seen[rows, other] = True
        found = squares(points[rows], centroids[other])
        closer = (found < least[rows]) | ((found == least[rows]) & (other < best[rows]))
        rows = rows[closer]
        best[rows], least[rows], place[rows] = other[closer], found[closer], 0
    return best, least


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _sums(centroids: np.ndarray) -> Callable:
    """Add up a task's vectors by their nearest centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            points = _points(batch["point"])
            if len(points):
                own, _ = nearest(points, centroids)
                counts += np.bincount(own, minlength=len(centroids))
                np.add.at(sums, own, points)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    return add


def _assign(centroids: np.ndarray) -> Callable:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, distance = nearest(_points(batch["point"]), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(own.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return label


def integer_points(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``point``, the integer components, of the vectors that can be clustered."""
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    step = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), x.cast("double"))) * SCALE))).cast("int"))
    return vectors.where(usable).select("vec_id", step.alias("point"))


def clusters(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS) -> DataFrame:
    """Assign vectors to ``k`` centroids that ``rounds`` rounds of k-means have moved.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Those
    with another number of components, or with null or non-finite ones, are left
    out. Centroids start as the vectors whose ids hash lowest. With fewer than
    ``k`` vectors there are as many centroids; an empty table gives an empty one.
    Repeated rows are vectors of their own. Vectors without an id come last as
    starting centroids and are clustered like others.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid_sha256`` of its centroid's components.
    """
    points = saved(integer_points(vectors, components), "points")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    if not start:
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                                 "'' AS centroid_sha256")
    centroids = np.array([row.point for row in start], np.int64)
    for _ in range(rounds):
        # One row per centroid comes back, however many vectors there are.
        parts = points.select("point").mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(components))).alias("sums"))
        for row in totals.collect():
            centroids[row.cluster] = [total // row.n for total in row.sums]

    labelled = saved(points.mapInArrow(
        _assign(centroids), f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = vectors.sparkSession.createDataFrame(
        [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])


def clusters_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
