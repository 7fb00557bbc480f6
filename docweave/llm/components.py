"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns `node`, `component`.

    `links` has two long columns; direction, order and repeats do not matter,
    and links with a null end are ignored. Nodes without a link to another
    node, and smallest nodes themselves, are not listed. The work per round is
    in proportion to the links, and the number of rounds grows with the
    logarithm of a component's length. Every round is a saved table.
    """
    first, second = links.columns
    high, low = F.greatest(first, second), F.least(first, second)
    both = F.col(first).isNotNull() & F.col(second).isNotNull() & (high != low)
    stars = saved(links.where(both).select(high.alias("node"), low.alias("component")).distinct(), "links")
    before = None
    while True:
        # Every node hands its larger neighbours over to its smallest one.
        ends = stars.union(stars.select("component", "node"))
        least = ends.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = ends.join(least, "node").where("component > node").select("component", "least").distinct()
        large = large.toDF("node", "component")
        # Every node links its smaller neighbours, and itself, to the smallest of them.
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component != least").select("component", "least")
        stars = saved(small.union(least).distinct().toDF("node", "component"), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of `a[i]` and `b[i]` for every i; a label is the smallest index of its group."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if np.array_equal(labels[a], labels[b]):
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
