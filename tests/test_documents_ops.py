"""Parsing, word chunking, chunk ids, hashing embedder, index, retrieval and answers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.operators.chunking import chunk_by_words, chunk_errors, chunk_ids, chunk_recursive, explode_chunks
from docweave.operators.embedding import HashingEmbedder
from docweave.operators.index import index_entries, unique_chunks
from docweave.operators.parsing import parse_documents, parse_errors, parsed_documents
from docweave.operators.prompting import assemble_context, question_table, render_prompt
from docweave.operators.retrieval import knn_join

EMB = HashingEmbedder(256)


def test_parse_text_extractor(spark):
    # Made up for the test, including deliberately invalid UTF-8 byte strings.
    rows = [
        ("one.pdf", b"one\x0ctwo"),
        ("ff.pdf", b"\x0c"),
        ("bad.pdf", b"\xff\xfe"),
        ("overlong.pdf", b"\xc0\xaf"),
        ("surrogate.pdf", b"\xed\xa0\x80"),
        ("empty.pdf", b""),
        ("crlf.pdf", "café\r\nx y".encode()),
    ]
    raw = spark.createDataFrame(
        [(p, None, len(c), bytearray(c)) for p, c in rows],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    got = {r["path"]: r for r in parse_documents(raw).collect()}
    assert (got["one.pdf"]["num_pages"], got["one.pdf"]["parsed_content"]) == (2, "one\ntwo")
    assert (got["ff.pdf"]["num_pages"], got["ff.pdf"]["parsed_content"]) == (2, "\n")
    assert (got["empty.pdf"]["num_pages"], got["empty.pdf"]["parsed_content"]) == (1, "")
    assert got["crlf.pdf"]["parsed_content"] == "café\r\nx y"
    for bad in ("bad.pdf", "overlong.pdf", "surrogate.pdf"):
        assert got[bad]["num_pages"] is None and got[bad]["parsed_content"] == ""
        assert got[bad]["parser_status"].startswith("ERROR: ")
    staged = parse_documents(raw)
    assert parse_errors(staged).count() + parsed_documents(staged).count() == len(rows)


WORD_CASES = [
    ("a b c d e f g", 4, 1, ["a b c d", "d e f g"]),
    ("a b c d e f g h", 4, 1, ["a b c d", "d e f g", "g h"]),
    ("a", 4, 1, ["a"]),
    ("", 4, 1, []),
    ("  \t\n", 4, 1, []),
    ("x y z", 4, 1, ["x y z"]),
]


@pytest.mark.parametrize("text,size,overlap,expected", WORD_CASES)
def test_word_chunks(spark, text, size, overlap, expected):
    df = spark.createDataFrame([(1, text)], "doc_id bigint, parsed_content string")
    row = chunk_by_words(df, size=size, overlap=overlap).first()
    assert row["chunked_text"] == expected
    assert row["chunker_status"] == "SUCCESS"


def test_word_chunks_match_python_on_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", F.col("text").alias("parsed_content"))
    got = {r["doc_id"]: r["chunked_text"] for r in chunk_by_words(docs, size=128, overlap=32).collect()}
    for r in docs.collect():
        w = [x for x in __import__("re").split(r"[ \t\n\x0b\x0c\r]+", r["parsed_content"]) if x]
        starts = range(0, max(len(w) - 33, 0) + 1, 96) if w else []
        assert got[r["doc_id"]] == [" ".join(w[s : s + 128]) for s in starts]


def test_null_text_is_a_chunk_error(spark):
    df = spark.createDataFrame([(1, None), (2, "a b"), (3, "")], "doc_id bigint, parsed_content string")
    for staged in (chunk_by_words(df), chunk_recursive(df)):
        errs = chunk_errors(staged, ("doc_id",)).collect()
        assert [(r["doc_id"], r["stage"]) for r in errs] == [(1, "chunk")]
        assert errs[0]["status"].startswith("ERROR: ")
        rows = explode_chunks(staged, ("doc_id",)).collect()
        assert [(r["doc_id"], r["chunk_index"], r["chunked_text"]) for r in rows] == [(2, 0, "a b")]


def test_chunk_ids_and_hashing_examples(spark):
    df = spark.createDataFrame([("alpha beta",), ("gamma",)], "chunked_text string")
    ids = [r["chunk_id"] for r in chunk_ids(df).collect()]
    assert ids == ["33cf6123dd5c46d7b6fdc9cd72abbf66", "05b048d7242cb7b8b57cfa3b1d65ecea"]
    v = EMB.embed(["alpha beta", "alpha beta alpha", None, "   "])
    nz = {int(i): float(v[0][i]) for i in np.flatnonzero(v[0])}
    assert nz == {163: -1.0, 176: 1.0}
    assert (v[0] == v[1]).all() and not v[2].any() and not v[3].any()


def test_hashing_matches_definition():
    for word in ["Über", "x y", "{context}", "%s", "日本"]:
        h = hashlib.md5(word.encode()).hexdigest()
        vec = EMB.embed([word])[0]
        bucket = int(h[:8], 16) % 256
        assert vec[bucket] == (1 if h[8] in "01234567" else -1)
        assert np.count_nonzero(vec) == 1


def _library(spark):
    rows = [("a.txt", 0, "alpha beta"), ("b.txt", 0, "alpha beta"), ("b.txt", 1, "gamma")]
    chunks = chunk_ids(spark.createDataFrame(rows, "path string, chunk_index int, chunked_text string"))
    return chunks, index_entries(chunks, EMB)


def test_unique_chunks_keep_every_source(spark):
    chunks, _ = _library(spark)
    got = {r["chunk_id"]: r for r in unique_chunks(chunks).collect()}
    ab = got["33cf6123dd5c46d7b6fdc9cd72abbf66"]
    assert [(s["path"], s["chunk_index"]) for s in ab["sources"]] == [("a.txt", 0), ("b.txt", 0)]
    assert ab["n_sources"] == 2 and len(got) == 2


def test_prompt_keeps_placeholders_in_questions(spark):
    df = spark.createDataFrame(
        [(1, "what is {context} and %s?", "[a.txt-0] x"), (2, None, "")], "question_id bigint, question string, context string"
    )
    got = {r["question_id"]: r["prompt"] for r in render_prompt(df, "C={context} Q={question} {question}").collect()}
    assert got[1] == "C=[a.txt-0] x Q=what is {context} and %s? what is {context} and %s?"
    assert got[2] is None


def test_question_table_validity(spark):
    rows = [(1, "ok"), (2, None), (3, ""), (4, "  　"), (5, "​")]
    df = spark.createDataFrame(rows, "question_id bigint, question string")
    got = {r["question_id"]: r["valid"] for r in question_table(spark, df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_knn_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        F.concat(F.col("source"), F.lit("/"), F.col("doc_id").cast("string")).alias("path"),
        F.col("text").alias("parsed_content"),
    )
    chunks = chunk_ids(explode_chunks(chunk_by_words(docs, size=128, overlap=32)))
    index = index_entries(chunks, EMB).cache()
    bench = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select(
        F.col("item_id").alias("question_id"), F.col("text").alias("question")
    )
    got = knn_join(bench, index, EMB, 4).collect()
    entries = index.select("chunk_id", "embedding").collect()
    ids = [e["chunk_id"] for e in entries]
    M = np.array([e["embedding"] for e in entries], dtype=np.float64)
    expect = {}
    for q in bench.collect():
        v = EMB.embed([q["question"]])[0].astype(np.float64)
        if not v.any():
            continue
        scored = [
            (-(float(M[i] @ v) / np.sqrt(float(M[i] @ M[i]) * float(v @ v))), ids[i])
            for i in range(len(ids))
            if M[i].any()
        ]
        expect[q["question_id"]] = [cid for _, cid in sorted(scored)[:4]]
    by_q = {}
    for r in sorted(got, key=lambda r: (r["question_id"], r["rank"])):
        by_q.setdefault(r["question_id"], []).append(r["chunk_id"])
    assert by_q == expect
    index.unpersist()


def test_assemble_context_orders_by_rank(spark):
    q = spark.createDataFrame([(1, "x"), (2, "y")], "question_id bigint, question string")
    hits = spark.createDataFrame(
        [(1, 2, "second", [("b/b.txt", 3)]), (1, 1, "first", [("a/a.txt", 0), ("z.txt", 1)])],
        "question_id bigint, rank int, chunked_text string, sources array<struct<path:string,chunk_index:int>>",
    )
    got = {r["question_id"]: r for r in assemble_context(q, hits).collect()}
    assert got[1]["context"] == "[a.txt-0] first\n[b.txt-3] second"
    assert got[1]["labels"] == ["a.txt-0", "b.txt-3"]
    assert (got[2]["context"], got[2]["labels"]) == ("", [])
