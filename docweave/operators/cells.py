"""Cells for the indexed search: k-means centres and nearest-centre assignment.

`train_cells` runs Lloyd's algorithm (k-means) as Spark jobs. Each round is
one pass over the vectors: every vector is assigned to its nearest centre
(squared Euclidean distance in double, ties to the lower cell) in an
Arrow-batched NumPy stage, and the new centres are per-cell means built with
partial aggregation. Only the C centres, C x D numbers, come back to the
driver between rounds. It starts from the C vectors with the smallest ids,
keeps the centre of a cell left empty, and stops after a round that changes
no assignment or after `max_rounds` rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from docweave.session import ship_package

# Numbers in one work array of a task (32 MB in double precision).
TILE_NUMBERS = 1 << 22


def _matrix(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in values]) if len(values) else np.zeros((0, 0))


def normalized(m: np.ndarray) -> np.ndarray:
    n = np.sqrt(np.einsum("ij,ij->i", m, m))
    n[n == 0] = 1.0
    return m / n[:, None]


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n nearest centres of each row, nearest first (ties to the lower index), and their squared distances.

    A matrix product finds the centres that may be among the nearest; only
    those are measured exactly. Tiles keep the memory the same for any number
    of centres.
    """
    n = min(n, centres.shape[0])
    cells = np.zeros((vectors.shape[0], n), dtype=np.int64)
    dist = np.zeros((vectors.shape[0], n), dtype=np.float64)
    centre_norm = np.einsum("ij,ij->i", centres, centres)
    tile = max(1, TILE_NUMBERS // max(1, centres.shape[0]))
    step = max(1, TILE_NUMBERS // max(1, centres.shape[1]))
    for s in range(0, vectors.shape[0], tile):
        v = vectors[s : s + tile]
        norm = np.einsum("ij,ij->i", v, v)
        rough = np.nan_to_num(norm[:, None] - 2 * (v @ centres.T) + centre_norm, nan=np.inf, posinf=np.inf)
        limit = np.partition(rough, n - 1, axis=1)[:, n - 1] + 1e-9 * (norm + centre_norm.max())
        rows, near = np.nonzero(rough <= np.nan_to_num(limit, nan=np.inf, posinf=np.inf)[:, None])
        exact = np.concatenate(
            [((v[rows[p : p + step]] - centres[near[p : p + step]]) ** 2).sum(axis=1) for p in range(0, len(rows), step)]
        )
        order = np.lexsort((near, exact, rows))
        picked = order[np.searchsorted(rows, np.arange(len(v)))[:, None] + np.arange(n)]
        cells[s : s + tile] = near[picked]
        dist[s : s + tile] = exact[picked]
    return cells, dist


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre per row (ties to the lower index) and its squared distance."""
    cells, dist = nearest_centres(vectors, centres, 1)
    return cells[:, 0], dist[:, 0]


def most_common_length(vectors: DataFrame, vec_col: str = "embedding") -> int | None:
    """The most common vector length (ties to the longer), or None when there is none."""
    row = (
        vectors.where(F.col(vec_col).isNotNull())
        .groupBy(F.size(vec_col).alias("d"))
        .count()
        .orderBy(F.col("count").desc(), F.col("d").desc())
        .first()
    )
    return None if row is None else int(row["d"])


def _assign_column(vec_col: str, centres: np.ndarray, previous: np.ndarray | None, normalize: bool):
    ship_package()
    schema = StructType(
        [
            StructField("cell", IntegerType()),
            StructField("distance", DoubleType()),
            StructField("previous", IntegerType()),
        ]
    )

    @F.pandas_udf(schema)
    def assign(vs: pd.Series) -> pd.DataFrame:
        m = _matrix(vs.tolist())
        if normalize:
            m = normalized(m)
        cell, dist = nearest(m, centres)
        prev = nearest(m, previous)[0] if previous is not None else np.full(len(cell), -1)
        return pd.DataFrame({"cell": cell.astype("int32"), "distance": dist, "previous": prev.astype("int32")})

    return assign(F.col(vec_col))


def train_cells(
    vectors: DataFrame,
    n_cells: int = 16,
    max_rounds: int = 20,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    normalize: bool = False,
) -> DataFrame:
    """cell, centroid (array<double>), size: k-means centres of the vectors of the most common length.

    With `normalize`, vectors are scaled to unit length first, so cells group
    vectors by direction, which suits cosine search.
    """
    spark = vectors.sparkSession
    if n_cells < 1:
        raise ValueError("n_cells must be at least 1")
    dim = most_common_length(vectors, vec_col)
    out_schema = "cell int, centroid array<double>, size bigint"
    if dim is None:
        return spark.createDataFrame([], out_schema)
    data = vectors.where(F.col(vec_col).isNotNull() & (F.size(vec_col) == dim)).select(
        id_col, F.col(vec_col).cast("array<double>").alias("v")
    )
    if normalize:
        data = data.withColumn("v", unit_length_column("v"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        init = data.orderBy(id_col).limit(n_cells).collect()
        centres = _matrix([r["v"] for r in init])
        previous = None
        sizes = np.zeros(centres.shape[0], dtype=np.int64)
        for round_no in range(1, max_rounds + 1):
            counts, changed_per_cell, acc = _round_partials(data, centres, previous)
            new = centres.copy()
            for c in range(centres.shape[0]):
                if counts[c] > 0:
                    new[c] = acc[c] / counts[c]
            changed = int(changed_per_cell.sum())
            previous, centres, sizes = centres, new, counts
            if round_no > 1 and changed == 0:
                break
        rows = [(int(c), [float(x) for x in centres[c]], int(sizes[c])) for c in range(centres.shape[0])]
        return spark.createDataFrame(rows, out_schema)
    finally:
        data.unpersist()


def sampled_cells(vectors: np.ndarray, n_cells: int, max_rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """k-means centres of a sample small enough for one process, and the number of vectors in each cell."""
    centres, cells = vectors[:n_cells].copy(), None
    for _ in range(max_rounds):
        now, _ = nearest(vectors, centres)
        if cells is not None and (now == cells).all():
            break
        cells = now
        sums = np.zeros_like(centres)
        np.add.at(sums, cells, vectors)
        sizes = np.bincount(cells, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres, np.bincount(cells, minlength=len(centres))


def _round_partials(data: DataFrame, centres: np.ndarray, previous: np.ndarray | None):
    """One k-means pass: per-cell counts, changed assignments and vector sums.

    Every task folds its vectors into at most C partial sums. These are added
    up per cell on the executors, so the driver gets one row per cell.
    """
    ship_package()
    n_cells = centres.shape[0]

    def run(batches):
        acc = np.zeros_like(centres)
        cnt = np.zeros(n_cells, dtype=np.int64)
        changed = np.zeros(n_cells, dtype=np.int64)
        for pdf in batches:
            m = _matrix(pdf["v"].tolist())
            if m.size == 0:
                continue
            cell, _ = nearest(m, centres)
            np.add.at(acc, cell, m)
            cnt += np.bincount(cell, minlength=n_cells)
            moved = cell if previous is None else cell[cell != nearest(m, previous)[0]]
            changed += np.bincount(moved, minlength=n_cells)
        used = np.flatnonzero(cnt)
        task = TaskContext.get().partitionId()
        if used.size:
            yield pd.DataFrame(
                {"task": task, "cell": used, "n": cnt[used], "changed": changed[used], "s": list(acc[used])}
            )

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("task")  # sums of doubles depend on their order
        total = np.sum(np.stack(parts["s"].tolist()), axis=0)
        return pd.DataFrame({"cell": parts["cell"][:1], "n": parts["n"].sum(), "changed": parts["changed"].sum(), "s": [total]})

    parts = (
        data.mapInPandas(run, "task int, cell int, n long, changed long, s array<double>")
        .groupBy("cell")
        .applyInPandas(add, "cell int, n long, changed long, s array<double>")
        .collect()
    )
    counts = np.zeros(n_cells, dtype=np.int64)
    changed = np.zeros(n_cells, dtype=np.int64)
    total = np.zeros_like(centres)
    for r in parts:
        counts[r["cell"]] += r["n"]
        changed[r["cell"]] += r["changed"]
        total[r["cell"]] += np.asarray(r["s"], dtype=np.float64)
    return counts, changed, total


def unit_length_column(vec_col: str):
    """Column: each vector scaled to unit length (zero vectors stay zero)."""
    ship_package()

    @F.pandas_udf(ArrayType(DoubleType()))
    def unit(vs: pd.Series) -> pd.Series:
        m = _matrix(vs.tolist())
        return pd.Series(list(normalized(m))) if m.size else pd.Series([[] for _ in range(len(vs))])

    return unit(F.col(vec_col))


def centre_matrix(cells: DataFrame) -> np.ndarray:
    """The centres as a (C, D) matrix, ordered by cell."""
    rows = cells.orderBy("cell").select("centroid").collect()
    return _matrix([r[0] for r in rows])


def assign_cells(
    vectors: DataFrame,
    cells: DataFrame,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    normalize: bool = False,
) -> DataFrame:
    """id, cell, distance for every vector as long as the centres."""
    centres = centre_matrix(cells)
    if centres.size == 0:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, cell int, distance double")
    dim = centres.shape[1]
    ok = vectors.where(F.col(vec_col).isNotNull() & (F.size(vec_col) == dim))
    return ok.select(id_col, _assign_column(vec_col, centres, None, normalize).alias("a")).select(
        id_col, F.col("a.cell").alias("cell"), F.col("a.distance").alias("distance")
    )


def probe_cells_column(vec_col: str, centres: np.ndarray, n_probe: int, normalize: bool = False):
    """Column: array of the n_probe nearest cells of each vector."""
    ship_package()

    @F.pandas_udf(ArrayType(IntegerType()))
    def probe(vs: pd.Series) -> pd.Series:
        m = _matrix(vs.tolist())
        if m.size == 0:
            return pd.Series([[] for _ in range(len(vs))])
        if normalize:
            m = normalized(m)
        return pd.Series([list(map(int, r)) for r in nearest_centres(m, centres, n_probe)[0]])

    return probe(F.col(vec_col))
