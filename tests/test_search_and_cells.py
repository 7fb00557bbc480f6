"""Blocked top-k joins and k-means cells against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.jobs import documents, vectors
from docweave.jobs.vectors import indexed_neighbours
from docweave.operators.cells import assign_cells, nearest_centres, train_cells
from docweave.operators.ivf import probe_topk
from docweave.operators import search
from docweave.operators.search import _block_plan, topk_join


def _brute(qs, items, k, exclude_self=False, scope=None):
    out = {}
    for qid, qv in qs:
        qv = np.asarray(qv, float)
        if not qv.any():
            continue
        groups = {}
        for iid, iv, sc in items:
            iv = np.asarray(iv, float)
            if not iv.any() or (exclude_self and iid == qid) or len(iv) != len(qv):
                continue
            s = float(qv @ iv) / np.sqrt(float(qv @ qv) * float(iv @ iv))
            groups.setdefault(sc, []).append((-s, iid))
        for sc, lst in groups.items():
            out[(qid, sc)] = [iid for _, iid in sorted(lst)[:k]]
    return out


def _vectors(n, d, seed, ints=True):
    rng = np.random.default_rng(seed)
    m = rng.integers(-2, 3, size=(n, d)).astype(float) if ints else rng.normal(size=(n, d))
    m[::17] = 0.0  # some zero vectors, which match nothing
    return m


def test_topk_matches_brute_force_across_blocks(spark):
    Q, I = _vectors(30, 8, 1), _vectors(400, 8, 2)
    I[5] = I[6]  # exact ties are broken by the smaller id
    q = spark.createDataFrame([(i, Q[i].tolist()) for i in range(len(Q))], "qid bigint, embedding array<double>")
    it = spark.createDataFrame([(f"c{j:04d}", I[j].tolist()) for j in range(len(I))], "cid string, embedding array<double>")
    for max_items, max_queries in [(10_000, 10_000), (37, 7)]:
        got = topk_join(q, it, 5, query_id="qid", item_id="cid", max_block_items=max_items, max_block_queries=max_queries)
        res = {}
        for r in sorted(got.collect(), key=lambda r: (r["qid"], r["rank"])):
            res.setdefault((r["qid"], None), []).append(r["cid"])
        assert res == _brute([(i, Q[i]) for i in range(len(Q))], [(f"c{j:04d}", I[j], None) for j in range(len(I))], 5)


def test_block_larger_than_a_tile_keeps_ties_in_order_and_bounds_pairs(monkeypatch):
    held = []

    def best_of_pairs(queries, items, pairs, k, real=search._best_of_pairs):
        held.append(sum(len(rows) for rows, _, _ in pairs))
        return real(queries, items, pairs, k)

    monkeypatch.setattr(search, "_best_of_pairs", best_of_pairs)
    items = np.random.default_rng(3).integers(-2, 3, (9_000, 8)).astype(np.float32)
    items[100:8_900] = items[100]  # equal vectors, more than a tile holds
    ids = [f"c{j:04d}" for j in range(len(items))]
    picked = [*range(90, 400), *range(8_800, 9_000)]
    queries, found, _, _ = search._score_block([ids[j] for j in picked], items[picked], ids, items, None, 5, True)
    got = {}
    for query, item in zip(queries, found):
        got.setdefault((query, None), []).append(item)
    some = picked[::25]
    rows = [(item, vector, None) for item, vector in zip(ids, items)]
    assert {key: got[key] for key in ((ids[j], None) for j in some)} == _brute([(ids[j], items[j]) for j in some], rows, 5, True)
    assert max(held) <= search._HELD_PAIRS + search._QUERY_TILE * search._ITEM_TILE


def test_blocks_with_scopes_hold_few_pairs(spark, monkeypatch):
    plans = []

    def plan(*args):
        plans.extend(found := _block_plan(*args))
        return found

    monkeypatch.setattr(search, "_block_plan", plan)
    Q, I = _vectors(900, 4, 5), _vectors(4_000, 4, 6)
    q = spark.createDataFrame([(i, Q[i].tolist()) for i in range(len(Q))], "qid bigint, embedding array<double>")
    items = [(j, I[j].tolist(), f"doc{j % 1_000}") for j in range(len(I))]
    it = spark.createDataFrame(items, "iid bigint, embedding array<double>, doc string")
    got = topk_join(q, it, 2, query_id="qid", item_id="iid", scope_col="doc")
    found = got.where("qid % 100 = 1").collect()
    (blocks,) = plans
    assert len(Q) * len(I) / (blocks["_nib"] * blocks["_nqb"]) <= 500_000
    best = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        best.setdefault((r["qid"], r["doc"]), []).append(r["iid"])
    # Scores of these short vectors of whole numbers tie often, and ties go to the smaller id.
    assert {key: len(ids) for key, ids in best.items()} == {
        key: len(ids) for key, ids in _brute([(i, Q[i]) for i in range(1, 900, 100)], items, 2).items()
    }


def test_topk_per_scope_and_self_exclusion(spark):
    V = _vectors(120, 6, 3, ints=False)
    scopes = [f"doc{j % 9}" for j in range(len(V))]
    items = spark.createDataFrame(
        [(j, V[j].tolist(), scopes[j]) for j in range(len(V))], "iid bigint, embedding array<double>, doc string"
    )
    q = spark.createDataFrame([(j, V[j].tolist()) for j in range(0, 120, 7)], "qid bigint, embedding array<double>")
    got = topk_join(q, items, 3, query_id="qid", item_id="iid", scope_col="doc", max_block_items=40)
    res = {}
    for r in sorted(got.collect(), key=lambda r: (r["qid"], r["doc"], r["rank"])):
        res.setdefault((r["qid"], r["doc"]), []).append(r["iid"])
    assert res == _brute([(j, V[j]) for j in range(0, 120, 7)], [(j, V[j], scopes[j]) for j in range(len(V))], 3)

    same = items.withColumnRenamed("iid", "nid")
    mine = items.withColumnRenamed("iid", "qid")
    got = topk_join(mine, same, 4, query_id="qid", item_id="nid", exclude_self=True)
    res = {}
    for r in sorted(got.collect(), key=lambda r: (r["qid"], r["rank"])):
        res.setdefault((r["qid"], None), []).append(r["nid"])
    assert res == _brute([(j, V[j]) for j in range(len(V))], [(j, V[j], None) for j in range(len(V))], 4, exclude_self=True)


def _lloyd(X, ids, C, rounds):
    order = np.argsort(ids)
    centres = X[order[:C]].copy()
    prev = None
    for r in range(1, rounds + 1):
        d = ((X[:, None, :] - centres[None]) ** 2).sum(-1)
        a = d.argmin(1)
        new = centres.copy()
        for c in range(C):
            if (a == c).any():
                new[c] = X[a == c].mean(0)
        changed = prev is None or (a != prev).any()
        centres, prev = new, a
        if r > 1 and not changed:
            break
    return centres, np.bincount(prev, minlength=C)


def test_kmeans_matches_lloyd(spark):
    rng = np.random.default_rng(7)
    X = np.concatenate([rng.normal(loc=c, size=(40, 4)) for c in (-3, 0, 3)])
    ids = rng.permutation(len(X)) + 100
    rows = [(int(ids[i]), X[i].tolist()) for i in range(len(X))] + [(1, None), (2, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    cells = train_cells(df, n_cells=5, max_rounds=20)
    want_c, want_n = _lloyd(X, ids, 5, 20)
    got = sorted(cells.collect(), key=lambda r: r["cell"])
    assert np.allclose([r["centroid"] for r in got], want_c, atol=1e-9)
    assert [r["size"] for r in got] == want_n.tolist() and sum(want_n) == len(X)
    assigned = assign_cells(df, cells)
    assert assigned.count() == len(X)


def test_probing_every_cell_is_exact(spark):
    V = _vectors(200, 5, 11, ints=False)
    items = spark.createDataFrame([(j, V[j].tolist()) for j in range(len(V))], "iid bigint, embedding array<double>")
    cells = train_cells(items.withColumnRenamed("iid", "vec_id"), n_cells=6)
    with_cell = items.join(
        assign_cells(items.withColumnRenamed("iid", "vec_id"), cells).withColumnRenamed("vec_id", "iid"), "iid"
    )
    q = items.where(F.col("iid") % 10 == 0).withColumnRenamed("iid", "qid")
    approx = probe_topk(q, with_cell, cells, 4, 6, query_id="qid", item_id="iid", normalize=False)
    exact = topk_join(q, items, 4, query_id="qid", item_id="iid")
    def key(df):
        return sorted((r["qid"], r["rank"], r["iid"]) for r in df.collect())

    assert key(approx) == key(exact)


def test_probing_skips_vectors_of_another_length(spark):
    rows = [(j, [float(j % 3), 1.0, float(j % 5)]) for j in range(30)] + [(100, [1.0, 2.0]), (101, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    cells = train_cells(df, n_cells=3)
    items = df.join(assign_cells(df, cells).select("vec_id", "cell"), "vec_id").withColumnRenamed("vec_id", "iid")
    got = probe_topk(df.withColumnRenamed("vec_id", "qid"), items, cells, 2, 3, query_id="qid", item_id="iid", normalize=False)
    qids = {r["qid"] for r in got.collect()}
    assert 100 not in qids and 101 not in qids and len(qids) == 30


def test_equal_vectors_tie_by_id_in_any_block(spark):
    rng = np.random.default_rng(5)
    V = np.repeat(rng.normal(size=(40, 64)), 5, axis=0)[rng.permutation(200)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(V)], "qid long, embedding array<double>")
    got = topk_join(
        df, df.withColumnRenamed("qid", "iid"), 4, query_id="qid", item_id="iid", exclude_self=True, max_block_items=60
    )
    found = {}
    for r in sorted(got.collect(), key=lambda r: (r["qid"], r["rank"])):
        found.setdefault(r["qid"], []).append(r["iid"])
    assert found == {i: [j for j in range(200) if j != i and (V[j] == V[i]).all()] for i in range(200)}


def test_a_large_scope_spans_blocks(spark):
    V = _vectors(90, 4, 9, ints=False)
    items = spark.createDataFrame(
        [(j, v.tolist(), "large" if j % 9 else "small") for j, v in enumerate(V)], "iid long, embedding array<double>, doc string"
    )
    q = items.where("iid % 7 = 1").select(F.col("iid").alias("qid"), "embedding")

    def found(size):
        rows = topk_join(q, items, 3, query_id="qid", item_id="iid", scope_col="doc", max_block_items=size).collect()
        return sorted((r["qid"], r["doc"], r["rank"], r["iid"]) for r in rows)

    assert found(15) == found(1000)


def test_nearest_centres_match_plain_distances():
    rng = np.random.default_rng(3)
    V, C = rng.integers(-2, 3, (500, 3)).astype(float), rng.integers(-2, 3, (70, 3)).astype(float)
    d = ((V[:, None] - C[None]) ** 2).sum(-1)
    cells, dist = nearest_centres(V, C, 6)
    want = np.argsort(d, axis=1, kind="stable")[:, :6]
    assert (cells == want).all() and np.allclose(dist, np.take_along_axis(d, want, axis=1))


def test_every_cell_probed_is_exact_for_mixed_lengths(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=3 if i % 4 else 5).tolist()) for i in range(120)] + [(200, None), (201, []), (202, [1.0])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = topk_join(
        v.where("size(embedding) > 0").withColumn("dim", F.size("embedding")),
        v.where("size(embedding) > 0").select(F.col("vec_id").alias("neighbor_id"), "embedding", F.size("embedding").alias("dim")),
        4, query_id="vec_id", item_id="neighbor_id", group_cols=["dim"], exclude_self=True,
    )
    got = indexed_neighbours(v, 4, n_cells=5, n_probe=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exact.collect()))


def test_indexed_search_finds_most_of_the_exact_hits(spark, data_root):
    folder = f"{data_root}/sf0.001"
    exact = {(r["question_id"], r["chunk_id"]): r["score"] for r in documents.knn_join_job(spark, folder).collect()}
    near = {(r["question_id"], r["chunk_id"]): r["score"] for r in vectors.indexed_knn_join_job(spark, folder).collect()}
    found = exact.keys() & near.keys()
    assert all(near[k] == pytest.approx(exact[k], abs=1e-12) for k in found) and len(found) >= 0.9 * len(exact)


def test_thousands_of_questions_share_one_copy_of_the_items():
    plan = _block_plan([{"_nq": 20_000, "_ni": 60_000}], 2, search.MAX_BLOCK_ITEMS, search.MAX_BLOCK_QUERIES)
    assert [(p["_nqb"], p["_nib"]) for p in plan] == [(1, 3)]


def test_scoring_single_precision_items_makes_no_second_copy_in_double():
    items = list(np.random.default_rng(3).normal(size=(8_000, 256)).astype(np.float32))
    ids = [f"{k:05d}" for k in range(len(items))]
    tracemalloc.start()
    try:
        queries, found, scores, _ = search._score_block(ids[:20], items[:20], ids, items, None, 1, False)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(queries) == list(found) == ids[:20] and np.allclose(scores, 1)
    assert peak < 4 * len(items) * 256 * 4
