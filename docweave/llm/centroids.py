"""k-means over integer vectors, with most centroids ruled out by a few rotated coordinates.

Every vector is stored once with its coordinates on the leading principal axes
and the length of what these leave over. The distance of two vectors is at
least that of their leading coordinates together with the difference of their
left-over lengths. In each round only centroids whose lower bound does not
exceed the distance to a first guess are measured in full, in whole numbers.
Assignments, sums and centroids are therefore exact, and equal on every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved

SEED = 3
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
AXES = 8
# Numbers in one work array of a task.
_TILE_NUMBERS = 1 << 21
# More than the rounding error of a squared distance, as a share of the squared lengths.
_ROUNDING = 1e-9


def whole_vectors(vectors: DataFrame, length: int, scale: int = SCALE) -> DataFrame:
    """`vec_id` and `ints`: each component times `scale`, rounded down, of sound vectors with `length` components.

    Leaves out vectors that are null, of another length, or hold null or
    non-finite components, and those too large for squared distances in 64 bits.
    """
    largest = int((2**62 / length) ** 0.5 / 2) / scale
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == length) & sound)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("ints"))


def principal_axes(rows: DataFrame, length: int, axes: int = AXES) -> np.ndarray:
    """The `axes` directions in which the vectors vary most, as columns."""
    axes = min(axes, length)
    if len(rows.take(2)) < 2:
        return np.eye(length, axes)
    found = PCA(k=axes, inputCol="v", outputCol="p").fit(rows.select(array_to_vector(F.col("ints").cast("array<double>")).alias("v")))
    return found.pc.toArray()


def rotated(ints: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each row, and the length of the rest."""
    leading = ints @ axes
    return leading, np.linalg.norm(ints - leading @ axes.T, axis=1)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Rows of a list column whose lists all have `length` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def store_rotated(rows: DataFrame, axes: np.ndarray) -> DataFrame:
    """Save `vec_id`, `ints`, `leading` and `rest` of every vector, so that no round rotates them again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotated(matrix(batch["ints"], len(axes)), axes)
            lists = pa.array(list(leading), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["ints"], lists, pa.array(rest)], ["vec_id", "ints", "leading", "rest"])

    return saved(rows.mapInArrow(run, "vec_id long, ints array<long>, leading array<double>, rest double"), "rotated-vectors")


def nearest(
    ints: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (of equally near ones the first) and its exact squared distance."""
    cluster, distance = np.zeros(len(ints), np.int64), np.zeros(len(ints), np.int64)
    centre_leading, centre_rest = rotated(centroids, axes)
    centre_square = (centroids.astype(float) ** 2).sum(axis=1).max()
    step = max(1, _TILE_NUMBERS // centre_leading.size)
    for at in range(0, len(ints), step):
        own = ints[at : at + step]
        rows = np.arange(len(own))
        bound = ((leading[at : at + step, None] - centre_leading) ** 2).sum(axis=2) + (rest[at : at + step, None] - centre_rest) ** 2
        guess = ((own - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
        limit = guess + _ROUNDING * ((own.astype(float) ** 2).sum(axis=1) + centre_square)
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        row, centre = np.nonzero(bound <= limit[:, None])
        for part in range(0, len(row), max(1, _TILE_NUMBERS // len(axes))):
            pairs = slice(part, part + max(1, _TILE_NUMBERS // len(axes)))
            exact[row[pairs], centre[pairs]] = ((own[row[pairs]] - centroids[centre[pairs]]) ** 2).sum(axis=1)
        cluster[at : at + step] = exact.argmin(axis=1)
        distance[at : at + step] = exact[rows, cluster[at : at + step]]
    return cluster, distance


def assign(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    """`vec_id`, `cluster` and squared `distance` of every stored vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(*_columns(batch, axes), centroids, axes)
            columns = [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(run, "vec_id long, cluster int, distance long")


def _columns(batch: pa.RecordBatch, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return matrix(batch["ints"], len(axes)), matrix(batch["leading"], axes.shape[1]), batch["rest"].to_numpy()


def moved_centroids(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The means of the vectors nearest to each centroid, rounded down; a centroid without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), len(axes) + 1), np.int64)
        for batch in batches:
            ints, *others = _columns(batch, axes)
            cluster, _ = nearest(ints, *others, centroids, axes)
            np.add.at(sums, cluster, np.column_stack([ints, np.ones(len(ints), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = stored.mapInArrow(run, "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "value"))
    # One row per centroid and component, whatever the number of tasks.
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()
    total = {(row["cluster"], row["place"]): int(row["total"]) for row in totals}
    moved = centroids.copy()
    for cluster in {cluster for cluster, _ in total}:
        moved[cluster] = [total[cluster, k] // total[cluster, len(axes)] for k in range(len(axes))]
    return moved


def cluster_vectors(
    vectors: DataFrame, length: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of `vec_id`, `embedding`: `vec_id`, `cluster`, squared `distance` per vector, and the centroids.

    Distances and centroids are in units of 1 / `SCALE`. The rounds begin at
    the vectors whose ids and `seed` have the smallest hashes; with fewer
    vectors than `clusters` there are fewer centroids. Unsound vectors (see
    `whole_vectors`) are left out, repeated rows count one by one, and other
    columns are not read. An empty table gives no rows and no centroids.
    """
    rows = saved(whole_vectors(vectors, length), "whole-vectors")
    axes = principal_axes(rows, length)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = rows.orderBy(place, "ints").limit(clusters).collect()
    centroids = np.array([row["ints"] for row in start], np.int64).reshape(-1, length)
    if not start:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    stored = store_rotated(rows, axes)
    for _ in range(rounds):
        moved = moved_centroids(stored, centroids, axes)
        if (moved == centroids).all():
            break
        centroids = moved
    return assign(stored, centroids, axes), centroids


def cluster_report(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to each vector the summed distances of its cluster and of all, and a digest of its centroid."""
    assigned = saved(assigned, "clusters")
    places = [(k, ",".join(map(str, row))) for k, row in enumerate(centroids.tolist())]
    digests = assigned.sparkSession.createDataFrame(places, "cluster int, centroid string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).first()[0]
    # One row per centroid.
    facts = F.broadcast(inertia.join(digests, "cluster").withColumn("inertia", F.lit(total).cast("long")))
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia"]
    return assigned.join(facts, "cluster").select(*columns, F.sha2("centroid", 256).alias("centroid_sha256"))
