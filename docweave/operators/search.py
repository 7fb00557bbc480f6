"""Exact top-k similarity joins, scored in size-bounded blocks.

Scoring every query against every item is inherent to exact search. It is
done without a cross join: both sides are hashed into blocks of bounded size,
each query is replicated to every item block of its group (and each item to
every query block), and one `cogroup` task scores one (query block, item
block) pair with a NumPy matrix product. Only that task's local top k per
query leaves it, so no pair is ever a row. A window over the candidates then
keeps the global top k per query.

Cosine similarity: dot / sqrt(|a|^2 |b|^2), in double. Zero vectors match
nothing. Ranks follow score descending, then item id ascending, so the
result is unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from docweave.functions.frames import pandas_dtype
from docweave.session import ship_package
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

MAX_BLOCK_ITEMS = 20_000
# Items are copied to every block of queries, so small blocks would shuffle them many times over.
MAX_BLOCK_QUERIES = 20_000
MIN_BLOCK_ITEMS = 256
# Pairs of a query and an item in a block whose items have scopes, since nearly every pair may be a result.
MAX_SCOPED_PAIRS = 500_000
# Queries and items scored at once, so that their scores stay in a core's cache.
_QUERY_TILE = 512
_ITEM_TILE = 2048
# Pairs that may be among the best ones and are held at once; many equal vectors give many of them.
_HELD_PAIRS = 500_000
# Blocks that one task scores at most, one after the other.
BLOCKS_PER_TASK = 8


def _stack(values) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, 0))
    single = all(getattr(v, "dtype", None) == np.float32 for v in values)
    return np.stack([np.asarray(v, dtype=np.float32 if single else np.float64) for v in values])


def _unit(vectors: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in single precision; a few at a time, since the division is done in double."""
    out = np.empty(vectors.shape, dtype=np.float32)
    for start in range(0, len(vectors), _QUERY_TILE):
        tile = slice(start, start + _QUERY_TILE)
        out[tile] = vectors[tile] / np.sqrt(squares[tile])[:, None]
    return out


def _rounding(dim: int) -> float:
    """Bounds the rounding errors of two dot products of unit vectors in single precision together."""
    return (dim + 4) * 2 * float(np.finfo(np.float32).eps)


def _near_pairs(queries: np.ndarray, items: np.ndarray, k: int, own: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Query rows, item columns and rough scores of all pairs that may be among a query's k best, and of few others.

    Takes unit vectors. Scores are computed for a tile of items at a time, which
    stays in a core's cache. The k-th best of the first tile is a floor that
    items of later tiles must reach. `own` is the column that each query must
    not find, or -1.
    """
    floor = np.full((len(queries), 1), -np.inf, np.float32)
    room = np.empty(len(queries) * min(len(items), _ITEM_TILE), np.float32)
    for start in range(0, len(items), _ITEM_TILE):
        tile = items[start : start + _ITEM_TILE]
        scores = np.matmul(queries, tile.T, out=room[: len(queries) * len(tile)].reshape(len(queries), -1))
        if own is not None:
            rows = np.flatnonzero((own >= start) & (own < start + len(tile)))
            scores[rows, own[rows] - start] = -np.inf
        if start == 0 and len(tile) >= k:
            # Negated, since scores that are not numbers sort last.
            best = np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
            floor = np.where(np.isnan(best), floor, -best - np.float32(_rounding(queries.shape[1])))
        places = np.flatnonzero(scores >= floor)
        rough = scores.reshape(-1)[places]
        places, rough = places[np.isfinite(rough)], rough[np.isfinite(rough)]
        yield places // len(tile), places % len(tile) + start, rough


def _best_of_pairs(
    queries: np.ndarray, items: np.ndarray, pairs: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, item columns and scores of the k best of these pairs for every query; ties go to the lower column.

    Rough scores are those of a matrix product in single precision, whose last
    digits depend on the block. All items that may be among the best are scored
    again in double, each summed in the same order, so equal vectors get equal
    scores in every block.
    """
    rows, columns, rough = (np.concatenate(parts) for parts in zip(*pairs, strict=True))
    order = np.lexsort((-rough, rows))
    rows, columns, rough = rows[order], columns[order], rough[order]
    # The k-th best of each query, or its last one.
    last = np.minimum(np.searchsorted(rows, rows) + k, np.searchsorted(rows, rows, side="right")) - 1
    close = rough >= rough[last] - _rounding(queries.shape[1])
    rows, columns, scores = rows[close], columns[close], np.empty(close.sum())
    for start in range(0, len(rows), _ITEM_TILE):
        at = slice(start, start + _ITEM_TILE)
        query, item = queries[rows[at]].astype(np.float64), items[columns[at]].astype(np.float64)
        scores[at] = (item * query).sum(axis=1) / np.sqrt((item * item).sum(axis=1) * (query * query).sum(axis=1))
    order = np.lexsort((columns, -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], scores[order]


def _scope_topk(
    k: int, query: np.ndarray, items: np.ndarray, norms: np.ndarray, scopes: np.ndarray, own: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Column indexes and scores of the k best items of every scope for one query; ties go to the lower index.

    `scopes` numbers the scope of each item, in ascending order.
    """
    scores = (items * query).sum(axis=1) / np.sqrt(norms * (query * query).sum())
    order = np.lexsort((-scores, scopes))
    if own is not None:
        order = order[order != own]
    sorted_scopes = scopes[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_scopes, sorted_scopes)
    best = order[place < k]
    return best, scores[best]


def _score_block(q_ids, q_vecs, i_ids, i_vecs, i_scope, k: int, exclude_self: bool):
    """Local top k per (query, scope) of one block; returns parallel arrays."""
    Q = _stack(q_vecs)
    I = _stack(i_vecs)
    nothing = np.zeros(0, dtype=object)
    if Q.size == 0 or I.size == 0 or Q.shape[1] != I.shape[1]:
        return nothing, nothing, np.zeros(0), nothing
    qn = np.einsum("ij,ij->i", Q, Q, dtype=np.float64)
    inorm = np.einsum("ij,ij->i", I, I, dtype=np.float64)
    q_keep = qn > 0
    i_keep = inorm > 0
    Q, qn, q_ids = Q[q_keep], qn[q_keep], np.asarray(q_ids, dtype=object)[q_keep]
    i_keep = np.flatnonzero(i_keep)
    i_ids = np.asarray(i_ids, dtype=object)[i_keep]
    i_scope = np.asarray(i_scope, dtype=object)[i_keep] if i_scope is not None else None
    if Q.shape[0] == 0 or i_keep.size == 0:
        return nothing, nothing, np.zeros(0), nothing
    # Sort items by (scope, id) so column order is id order within each scope.
    order = np.lexsort((i_ids, i_scope)) if i_scope is not None else np.argsort(i_ids, kind="stable")
    I, inorm, i_ids = I[i_keep[order]], inorm[i_keep[order]], i_ids[order]
    id_pos = {v: j for j, v in enumerate(i_ids)} if exclude_self else {}
    found = []
    if i_scope is not None:
        i_scope = i_scope[order]
        scopes = np.concatenate([[0], np.cumsum(i_scope[1:] != i_scope[:-1])])
        Q, I = Q.astype(np.float64), I.astype(np.float64)
        norms = (I * I).sum(axis=1)
        for row, (query, qid) in enumerate(zip(Q, q_ids)):
            best, scores = _scope_topk(k, query, I, norms, scopes, id_pos.get(qid))
            found.append((np.full(len(best), row), best, scores))
    else:
        unit_queries, unit_items = _unit(Q, qn), _unit(I, inorm)
        own = np.array([id_pos.get(qid, -1) for qid in q_ids]) if exclude_self else None
        for start in range(0, len(Q), _QUERY_TILE):
            tile = slice(start, start + _QUERY_TILE)
            pairs = []
            for near in _near_pairs(unit_queries[tile], unit_items, k, None if own is None else own[tile]):
                pairs.append(near)
                if sum(len(rows) for rows, _, _ in pairs) > _HELD_PAIRS:
                    pairs = [_best_of_pairs(Q[tile], I, pairs, k)]
            rows, best, scores = _best_of_pairs(Q[tile], I, pairs, k)
            found.append((rows + start, best, scores))
    rows, best, scores = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return q_ids[rows], i_ids[best], scores, i_scope[best] if i_scope is not None else None


def _block_plan(sizes: list[dict], parallelism: int, max_items: int, max_queries: int) -> list[dict]:
    """Number of query and item blocks per group, so every block stays bounded."""
    plan = []
    for g in sizes:
        nib = max(1, math.ceil(g["_ni"] / max_items))
        nqb = max(1, math.ceil(g["_nq"] / max_queries))
        plan.append({**g, "_nib": nib, "_nqb": nqb})
    total = sum(p["_nib"] * p["_nqb"] for p in plan)
    if plan and total < parallelism:
        factor = math.ceil(parallelism / total)
        for p in plan:
            p["_nib"] = max(p["_nib"], min(p["_nib"] * factor, math.ceil(p["_ni"] / MIN_BLOCK_ITEMS)))
    return plan


def topk_join(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    query_id: str,
    item_id: str,
    query_vec: str = "embedding",
    item_vec: str = "embedding",
    group_cols: Sequence[str] = (),
    scope_col: str | None = None,
    exclude_self: bool = False,
    max_block_items: int = MAX_BLOCK_ITEMS,
    max_block_queries: int = MAX_BLOCK_QUERIES,
) -> DataFrame:
    """Top k items per query by cosine, among items with equal `group_cols`.

    With `scope_col`, the top k is taken within each value of that item column
    (for example per document). A scope stays inside one block unless it alone
    holds more than `max_block_items` items.
    Output: query_id, [scope_col,] rank (int, from 1), item_id, score (double).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Scopes too large for one block are told by this limit, whatever the size of blocks.
    max_scope_items = max_block_items
    spark = queries.sparkSession
    ship_package(spark)
    group_cols = list(group_cols)
    # Fresh aliases keep the two sides apart when they come from one table.
    q = queries.select(*[F.col(c).alias(c) for c in group_cols], F.col(query_id).alias("_qid"), F.col(query_vec).alias("_qv"))
    item_cols = [F.col(item_id).alias("_iid"), F.col(item_vec).alias("_iv")]
    if scope_col:
        item_cols.append(F.col(scope_col).alias("_scope"))
    i = items.select(*[F.col(c).alias(c) for c in group_cols], *item_cols)

    # Group sizes: one small row per group, so they can be planned on the driver.
    if group_cols:
        sizes = (
            q.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nq"))
            .join(i.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_ni")), group_cols)
            .collect()
        )
        sizes = [r.asDict() for r in sizes]
    else:
        nq, ni = q.count(), i.count()
        sizes = [{"_nq": nq, "_ni": ni}] if nq and ni else []
    if scope_col:
        most = max((g["_nq"] for g in sizes), default=1)
        max_block_queries = min(max_block_queries, most, math.isqrt(MAX_SCOPED_PAIRS))
        max_block_items = min(max_block_items, MAX_SCOPED_PAIRS // max_block_queries)
    plan = _block_plan(sizes, spark.sparkContext.defaultParallelism * 2, max_block_items, max_block_queries)

    q_id_field = queries.schema[query_id]
    i_id_field = items.schema[item_id]
    fields = [StructField(query_id, q_id_field.dataType, True)]
    if scope_col:
        fields.append(StructField(scope_col, items.schema[scope_col].dataType, True))
    fields += [StructField(item_id, i_id_field.dataType, True), StructField("score", DoubleType(), True)]
    out_schema = StructType(fields)
    if not plan:
        return spark.createDataFrame([], out_schema).withColumn("rank", F.lit(1)).select(
            query_id, *([scope_col] if scope_col else []), "rank", item_id, "score"
        )

    if group_cols:
        block_schema = StructType(
            [StructField(c, q.schema[c].dataType, True) for c in group_cols]
            + [StructField("_nqb", IntegerType(), False), StructField("_nib", IntegerType(), False)]
        )
        blocks = spark.createDataFrame(
            [tuple(p[c] for c in group_cols) + (int(p["_nqb"]), int(p["_nib"])) for p in plan], block_schema
        )
        # One row per group, a count known on the driver: safe to broadcast.
        blocks = F.broadcast(blocks)
        q_sized = q.join(blocks, group_cols, "inner")
        i_sized = i.join(blocks, group_cols, "inner")
    else:
        nqb, nib = int(plan[0]["_nqb"]), int(plan[0]["_nib"])
        q_sized = q.withColumns({"_nqb": F.lit(nqb), "_nib": F.lit(nib)})
        i_sized = i.withColumns({"_nqb": F.lit(nqb), "_nib": F.lit(nib)})
    block_key = [F.col("_iid")]
    if scope_col:
        parts = i.groupBy("_scope").agg(F.ceil(F.count(F.lit(1)) / max_scope_items).alias("_parts")).where("_parts > 1")
        i_sized = i_sized.join(parts, "_scope", "left")
        block_key = [F.col("_scope"), F.pmod(F.xxhash64("_iid"), F.coalesce("_parts", F.lit(1)))]
    qx = q_sized.select(
        *group_cols,
        "_qid",
        "_qv",
        F.pmod(F.xxhash64("_qid"), F.col("_nqb")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_nib") - 1)).alias("_ib"),
    )
    ix = i_sized.select(
        *group_cols,
        *[c for c in ("_iid", "_iv", "_scope") if c in i.columns],
        F.pmod(F.xxhash64(*block_key), F.col("_nib")).cast("int").alias("_ib"),
        F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("_qb"),
    )
    keys = [*group_cols, "_qb", "_ib"]
    has_scope = bool(scope_col)
    # Both sides are hash-partitioned on the block keys with a fixed count, so
    # the cogroup needs no further exchange and adaptive execution cannot fold
    # the scoring into a few tasks.
    n_groups = sum(p["_nib"] * p["_nqb"] for p in plan)
    few = max(spark.sparkContext.defaultParallelism * 4, math.ceil(n_groups / BLOCKS_PER_TASK))
    n_parts = max(1, min(n_groups, few))
    qx = qx.repartition(n_parts, *keys)
    ix = ix.repartition(n_parts, *keys)

    dtypes = {f.name: pandas_dtype(f.dataType) for f in out_schema.fields}

    def score(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or ipdf.empty:
            return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in dtypes.items()})
        qs, its, ss, scs = _score_block(
            qpdf["_qid"].tolist(),
            qpdf["_qv"].tolist(),
            ipdf["_iid"].tolist(),
            ipdf["_iv"].tolist(),
            ipdf["_scope"].tolist() if has_scope else None,
            k,
            exclude_self,
        )
        data = {query_id: qs}
        if has_scope:
            data[scope_col] = scs
        data[item_id] = its
        data["score"] = ss
        return pd.DataFrame({c: pd.Series(data[c], dtype=dtypes[c]) for c in dtypes})

    candidates = qx.groupBy(*keys).cogroup(ix.groupBy(*keys)).applyInPandas(score, out_schema)
    part = [query_id] + ([scope_col] if scope_col else [])
    w = Window.partitionBy(*part).orderBy(F.col("score").desc(), F.col(item_id).asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*part, "rank", item_id, "score")
    )
