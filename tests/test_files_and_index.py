"""File scan, ingest stages, index build and sync, and the streaming sync paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docweave.operators.embedding import HashingEmbedder
from docweave.operators.index import build_index, chunk_changes, index_drift, index_entries, sync_index
from docweave.plans.ingest import ChunkSettings, ingest, stage_counts
from docweave.sources.files import listing_files, require_files, scan_files

EMB = HashingEmbedder(256)


def _tree(root: str) -> None:
    # A made-up landing folder; "s p.pdf" holds deliberately invalid UTF-8.
    files = {
        "a.pdf": b"alpha beta",
        "sub/b.pdf": b"alpha beta\x0cgamma",
        "s p.pdf": b"\xff\xfe",
        "C.PDF": b"x",
        "n.txt": b"x",
        "_h.pdf": b"x",
        ".d.pdf": b"x",
        "zero.pdf": b"",
        "_skip/in.pdf": b"x",
        "blank.pdf": b"  \x0c ",
    }
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def test_scan_rule(spark, scratch):
    root = os.path.join(scratch, "landing")
    _tree(root)
    got = sorted(r["path"] for r in scan_files(spark, root).collect())
    assert got == ["a.pdf", "blank.pdf", "s p.pdf", "sub/b.pdf"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert scan_files(spark, empty).count() == 0
    with pytest.raises(FileNotFoundError):
        require_files(scan_files(spark, empty), empty)


def test_listing_rule_matches_scan(spark, scratch):
    root = os.path.join(scratch, "landing")
    _tree(root)
    scanned = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listed = sorted(r["path"] for r in listing_files(scanned, "file:" + root).collect())
    assert listed == sorted(r["path"] for r in scan_files(spark, root).collect())


def test_ingest_stages_and_counts(spark, scratch):
    root = os.path.join(scratch, "landing")
    _tree(root)
    loc = os.path.join(scratch, "stages")
    chunks = ingest(spark, scan_files(spark, root), loc, ChunkSettings(size=8, overlap=0), root=root)
    rows = sorted((r["path"], r["chunk_index"], r["chunked_text"]) for r in chunks.collect())
    assert rows == [("a.pdf", 0, "alpha"), ("a.pdf", 1, "beta"), ("sub/b.pdf", 0, "alpha"), ("sub/b.pdf", 1, "beta"), ("sub/b.pdf", 2, "gamma")]
    counts = {r["stage"]: r["n"] for r in stage_counts(spark, loc).collect()}
    assert counts == {"files": 4, "parse_errors": 1, "parsed": 3, "chunk_errors": 0, "chunks": 5, "no_chunks": 1}


def _chunks(spark, rows):
    df = spark.createDataFrame(rows, "path string, chunk_index int, chunked_text string")
    return df.withColumn("chunk_id", F.md5("chunked_text"))


def _canon(index):
    return sorted(
        (r["chunk_id"], r["chunked_text"], tuple((s["path"], s["chunk_index"]) for s in r["sources"]), tuple(r["embedding"]))
        for r in index.collect()
    )


V1 = [("a.txt", 0, "alpha beta"), ("b.txt", 0, "alpha beta"), ("b.txt", 1, "gamma")]
V2 = [("b.txt", 0, "alpha beta"), ("b.txt", 1, "gamma delta"), ("c.txt", 0, "gamma")]


def test_sync_equals_rebuild_and_replay(spark, scratch):
    old, new = _chunks(spark, V1), _chunks(spark, V2)
    index = build_index(old, EMB, os.path.join(scratch, "index"))
    assert build_index(new, EMB, os.path.join(scratch, "index")).count() == 2  # existing index left as it is
    changes = chunk_changes(old, new).cache()
    synced = sync_index(index, changes, EMB).cache()
    assert _canon(synced) == _canon(index_entries(new, EMB))
    assert _canon(sync_index(synced, changes, EMB)) == _canon(synced)
    assert index_drift(synced, index_entries(new, EMB)).count() == 0
    drift = {r["chunk_id"]: r["issue"] for r in index_drift(index, index_entries(new, EMB)).collect()}
    assert sorted(drift.values()) == ["missing", "sources", "sources"]
    other = HashingEmbedder(64)
    with pytest.raises(ValueError):
        sync_index(index, changes, other)


def test_delete_keeps_shared_entry(spark):
    old = _chunks(spark, V1)
    index = index_entries(old, EMB)
    deletes = chunk_changes(old, _chunks(spark, V1[1:]))
    after = {r["chunk_id"]: r for r in sync_index(index, deletes, EMB).collect()}
    ab = after["33cf6123dd5c46d7b6fdc9cd72abbf66"]
    assert [(s["path"], s["chunk_index"]) for s in ab["sources"]] == [("b.txt", 0)] and len(after) == 2
