"""Near-duplicate vectors by E8 lattice hashing.

Each of several tables projects the unit vectors to eight random directions
and files a vector under the nearest point of the E8 lattice and the next
nearest ones around it. Similar vectors share a point in some table almost
surely; for every pair that does, the cosine is computed in double precision.
Pairs are counted where they are found and never listed: a pair that shares
several points counts at one of them alone, which both vectors' points decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.blocks import comparison_units, sorted_runs
from docweave.llm.common import saved
from docweave.llm.components import connected_components, join_labels

MIN_COSINE = 0.9
TABLES = 6
POINTS = 4
SCALE = 5.0
SEED = 8
UNIT_ROWS = 4096


def shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its nearest neighbours."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            steps.append(step)
    halves = [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=8)]
    return np.array(steps + [h for h in halves if h.sum() % 2 == 0])


def nearest_points(values: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half-odd coordinates with an even sum."""

    def even(at: np.ndarray) -> np.ndarray:
        point = np.rint(at)
        rest = at - point
        worst = np.abs(rest).argmax(1)
        odd = np.flatnonzero(point.sum(1) % 2)
        point[odd, worst[odd]] += np.where(rest[odd, worst[odd]] >= 0, 1, -1)
        return point

    whole, half = even(values), even(values - 0.5) + 0.5
    nearer = ((values - whole) ** 2).sum(1) <= ((values - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of norm 1 in double precision, from lists of one length."""
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(len(vectors), -1)
    # Scaling first keeps the squares of very large or small numbers in range.
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def lattice_cells(vectors: np.ndarray, tables: int, points: int, scale: float, seed: int) -> np.ndarray:
    """`tables * points` cell numbers per unit vector; cells of different tables have different numbers."""
    length, steps, found = vectors.shape[1], shortest_vectors(), []
    for table in range(tables):
        random = np.random.default_rng([seed, table, length])
        directions = np.linalg.qr(random.normal(size=(max(length, 8), 8)))[0][:length]
        at = vectors @ directions * scale * np.sqrt(length / 64) + random.uniform(size=8)
        home = nearest_points(at)
        order = np.argsort(-((at - home) @ steps.T), axis=1, kind="stable")[:, : points - 1]
        near = np.concatenate([home[:, None], home[:, None] + steps[order]], axis=1)
        mixer = random.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
        mixed = (2 * near).astype(np.int64).astype(np.uint64) * mixer
        cells = mixed.sum(-1, dtype=np.uint64) + np.uint64(length) * mixer[0]
        found.append(cells + np.uint64(table) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(found, axis=1).view(np.int64)


def _links_in_unit(table: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, the copies linked to each row here, and the ends of links that connect the unit's groups."""
    n = table.num_rows
    vectors = unit_vectors(table["vector"])
    cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    copies, cell = table["copies"].to_numpy(), table["cell"][0].as_py()
    part, crossed = table["part"].to_numpy(), table["part_a"][0].as_py() != table["part_b"][0].as_py()
    linked, labels = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, n, 256):
        a, b = np.nonzero(vectors[start : start + 256] @ vectors[start:].T >= min_cosine)
        a, b = a + start, b + start
        keep = (b > a) & (part[a] != part[b]) if crossed else b > a
        a, b = a[keep], b[keep]
        labels = join_labels(labels, a, b)
        for at in range(0, len(a), 20_000):
            x, y = a[at : at + 20_000], b[at : at + 20_000]
            shared = (cells[x][:, :, None] == cells[y][:, None, :]).any(2)
            first = np.where(shared, cells[x], np.iinfo(np.int64).max).min(1) == cell
            np.add.at(linked, x[first], copies[y[first]])
            np.add.at(linked, y[first], copies[x[first]])
    moved = np.flatnonzero(labels != np.arange(n))
    return np.flatnonzero(linked), linked[linked > 0], moved, labels[moved]


def similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    points: int = POINTS,
    scale: float = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Group vectors that are linked by a cosine of at least `min_cosine`.

    Takes `vec_id` and `embedding`. Gives per row `vec_id`, `n_links` (other
    rows linked directly), `component_id` (smallest `vec_id` reachable over
    links, its own included) and `kept` (whether that is its own id). No pair
    below the cosine is linked. Pairs just at it are found with a chance above
    0.999 at the default settings, closer ones more surely.

    Vectors that are null, empty, all zero, or hold null or non-finite numbers
    link with nothing; neither do vectors of different lengths. Equal vectors
    are compared once, for all their copies. Rows that share a `vec_id` are
    rows of one group. Rows without one link as well; a group of such rows only
    has no `component_id`.
    """
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(sound, F.col("embedding")).alias("vector"))
    rows = rows.withColumn("content", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("vector is not null").groupBy("content", "vector")
    distinct = distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    # Vectors without any id are numbered after the largest one, so that they never name a group that has an id.
    largest = rows.agg(F.max("vec_id")).first()[0] or 0
    unnamed = F.lit(largest + 1).cast("long") + F.monotonically_increasing_id()
    distinct = saved(distinct.withColumn("node", F.coalesce("node", unnamed)), "vectors")

    def file_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in pc.unique(lengths):
                part = batch.filter(pc.equal(lengths, length))
                units = unit_vectors(pa.chunked_array([part["vector"]]))
                cells = lattice_cells(units, tables, points, scale, seed)
                ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
                yield part.append_column("cells", pa.ListArray.from_arrays(ends, pa.array(cells.reshape(-1))))

    schema = T.StructType([*distinct.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])
    filed = distinct.mapInArrow(file_cells, schema).withColumn("cell", F.explode("cells"))
    units = comparison_units(filed, ["cell"], "content", UNIT_ROWS)
    unit = ["cell", "part_a", "part_b"]
    compared = units.repartition(*unit).sortWithinPartitions(*unit)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, unit):
            if table.num_rows == 1:
                continue
            own, linked, ends, others = _links_in_unit(table, min_cosine)
            content, node = table["content"].to_numpy(), table["node"].to_numpy()
            n, m = len(own), len(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([content[own], np.zeros(m, np.int64)])),
                    pa.array(np.concatenate([linked, np.zeros(m, np.int64)])),
                    pa.array(np.concatenate([np.zeros(n, np.int64), node[ends]])),
                    pa.array(np.concatenate([np.zeros(n, np.int64), node[others]])),
                ],
                ["content", "n", "node", "other"],
            )

    found = saved(compared.mapInArrow(compare, "content long, n long, node long, other long"), "vector-links")
    counts = found.where("n > 0").groupBy("content").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n = 0").select("node", "other"))
    known = distinct.select("content", "node", "copies").join(counts, "content", "left").join(groups, "node", "left")
    known = known.select(
        "content",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    known = known.withColumn("component_id", F.when(F.col("component_id") <= largest, F.col("component_id")))
    result = rows.drop("vector").join(known, "content", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
