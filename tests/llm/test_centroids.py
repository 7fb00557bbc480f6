"""Clusters against a plain k-means over whole numbers."""

from __future__ import annotations

import hashlib
from math import floor

import numpy as np
import pytest

from docweave.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], length: int, clusters: int, rounds: int) -> dict:
    """Cluster and squared distance by id, measuring every centroid in Python's own integers."""
    sound = [(i, v) for i, v, *_ in rows if v and len(v) == length and None not in v and np.isfinite(v).all()]
    points = [(i, [floor(1024 * x) for x in v]) for i, v in sound]
    starts = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]
    centres = [p for _, p in starts]

    def closest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, p in points:
            members.setdefault(closest(p)[1], []).append(p)
        for k, found in members.items():
            centres[k] = [sum(column) // len(found) for column in zip(*found, strict=True)]
    return {i: closest(p)[::-1] for i, p in points}, centres


def vectors(length: int) -> list[tuple]:
    random = np.random.default_rng(5)
    groups = random.normal(size=(6, length))
    made = [(groups[k % 6] + random.normal(size=length) * 0.4).tolist() for k in range(150)]
    made += [made[0]] * 40 + [[0.0] * length] * 3
    made += [None, [], [1.0], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1)]
    return [(k, v, "own") for k, v in enumerate(made)]


@pytest.mark.parametrize("length,clusters", [(12, 8), (5, 3), (12, 400)])
def test_clusters_match_plain_k_means(spark, length, clusters):
    rows = vectors(length)
    got, centres = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), length, clusters, rounds=6)
    want, plain_centres = plain_clusters(rows, length, clusters, rounds=6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.collect()} == want
    assert centres.tolist() == plain_centres


def test_few_repeated_and_missing_vectors(spark):
    rows = [(None, [1.0, 2.0], ""), (4, [1.0, 2.0], ""), (4, [1.0, 2.0], ""), (5, [1e300, 0.0], "")]
    got, centres = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), length=2)
    report = centroids.cluster_report(got, centres).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["inertia"]) for r in report) == [(0, 0, 0), (4, 0, 0), (4, 0, 0)]
    assert {r["centroid_sha256"] for r in report} == {hashlib.sha256(b"1024,2048").hexdigest()}
    for n in (0, 1):
        got, centres = centroids.cluster_vectors(spark.createDataFrame(rows[:n], SCHEMA), length=2)
        assert len(centres) == n and centroids.cluster_report(got, centres).count() == n
