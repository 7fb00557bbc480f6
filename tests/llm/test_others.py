"""Vectors, conversations and archives against plain Python over small tables with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm import lattice, reply_trees, warc
from docweave.llm.components import connected_components


def test_components_of_chains_stars_and_repeats(spark):
    links = [(k, k + 1) for k in range(10, 200)] + [(500, k) for k in range(501, 700)] + [(3, 3), (None, 4), (7, 8), (8, 7), (7, 8)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 10 for k in range(11, 201)}, **{k: 500 for k in range(501, 700)}, 8: 7}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "UNIT_ROWS", 40)
    random = np.random.default_rng(6)
    centres = random.normal(size=(40, 32))
    near = np.repeat(centres[:10], 8, axis=0) + random.normal(size=(80, 32)) * 0.25
    vectors = [*centres.tolist(), *near.tolist(), *[centres[0].tolist()] * 30]
    vectors += [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [1e300] * 32, [1.0] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))

    def cosine(a, b):
        if not all(v and len(v) == len(a) and None not in v and np.isfinite(v).all() and any(v) for v in (a, b)):
            return 0
        a, b = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    linked = {i: {j for j, b in rows if j != i and a and b and cosine(a, b) >= 0.9} for i, a in rows}
    group = {i: i for i, _ in rows}
    for _ in range(12):
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in group}
    got = lattice.similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {i: (len(linked[i]), group[i], group[i] == i) for i, _ in rows}


def test_vectors_without_an_id_join_groups(spark):
    a, near, other = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 0.0, 1.0]
    rows = [(None, a), (7, near), (8, near), (None, other), (None, [0.0, 0.01, 1.0]), (9, [0.0, 1.0, 0.0])]
    got = lattice.similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in got)
    assert found == [(0, 1, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (8, 2, 7), (9, 0, 9)]


def test_nearest_lattice_point_is_nearest():
    steps = lattice.shortest_vectors()
    assert len(steps) == 240 and np.allclose((steps**2).sum(1), 2)
    at = np.random.default_rng(1).normal(size=(500, 8)) * 3
    points = lattice.nearest_points(at)
    own = ((at - points) ** 2).sum(1)
    assert (own[:, None] <= ((at[:, None] - points[:, None] - steps) ** 2).sum(2) + 1e-9).all()


def test_best_branches_of_a_reply_tree(spark):
    """The chat turns are made up for the test; one holds the template's own marks."""
    odd = "a \\ <|end|> <\\| <|turn|>assistant<|text|>"
    rows = [
        (1, 1, None, "user", odd, None), (1, 2, 1, "assistant", odd, 1.0), (1, 3, 1, "assistant", "no", 3.0),
        (1, 4, 2, "user", None, 5.0), (1, 4, 2, "user", None, 5.0), (None, 1, 99, "assistant", "x", 0.0),
        (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (3, None, None, "user", "no id", 0.0),
    ]
    trees = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = reply_trees.format_reply_trees(trees)
    turns = reply_trees.parse_turns(F.col("formatted")).alias("turns")
    loss = reply_trees.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    found = {(r["tree_id"], r["rank"]): r for r in got.select("*", turns, loss).collect()}
    assert set(found) == {(1, 1), (1, 2), (None, 1)}
    assert [tuple(t) for t in found[1, 1]["turns"]] == [("user", odd), ("assistant", odd), ("user", "")]
    assert found[1, 1]["loss"] == odd and found[1, 2]["loss"] == "no" and found[1, 1]["score"] == 6.0
    assert reply_trees.format_reply_trees(trees, branches=1).count() == 2
    assert reply_trees.format_reply_trees(trees.where("false")).count() == 0


def test_long_thread_with_repeated_and_null_turns(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"t{k}") for k in range(150)] + [(2, None, None, None)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in reply_trees.conversation_digests(table).collect()}
    text = "".join(f"{role}\n{text}\n" for _, _, role, text in rows[:150])
    assert got[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (2, 0)


def test_archives_give_back_every_capture(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a.b/c?d#e", long), (3, "http://a.b", long), (9, None, long), (1, "x\r\ny", "short"), (2, "", "short"), (4, "u", None), (4, "u", None), (None, "n", long)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    records = warc.read_records(spark, f"{scratch}/w")
    captures = warc.captures(records)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(captures).collect()}

    def facts(text, kind, refers_to=None):
        return len((text or "").encode()), hashlib.sha256((text or "").encode()).hexdigest(), kind, refers_to

    assert got == {
        3: facts(long, "response"), 5: facts(long, "revisit", 3), 9: facts(long, "revisit", 3), None: facts(long, "revisit", 3),
        1: facts("short", "response"), 2: facts("short", "response"), 4: facts(None, "response"),
    }
    nested = captures.where("response.payload_bytes = 5").first()
    assert nested["response"]["payload"] == b"short" and "GET" in nested["request"]["http"]
    names = [n for n in os.listdir(f"{scratch}/w") if n.startswith("part-")]
    assert all(gzip.open(f"{scratch}/w/{n}").read(8) == b"WARC/1.1" for n in names)


def test_equal_pages_keep_their_own_records(spark, scratch):
    rows = [(1, "http://a.b", "x" * 200)] * 3 + [(2, "http://a.b", "short")] * 2 + [(3, "http://a.b", "x" * 200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    got = warc.archived_pages(warc.captures(warc.read_records(spark, f"{scratch}/w"))).collect()
    found = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in got)
    assert found == [(1, "response", 0), (1, "revisit", 1), (1, "revisit", 1), (2, "response", 0), (2, "response", 0), (3, "revisit", 1)]


def test_empty_page_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/w", "2026-01-01T00:00:00Z")
    assert warc.captures(warc.read_records(spark, f"{scratch}/w")).count() == 0
