"""Shards against the mixture of the whole table."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from docweave.llm import sharding

# A source with most rows, some small ones, missing sources, repeated rows and own columns with clashing names.
SOURCES = ["web"] * 700 + ["books"] * 200 + ["code"] * 61 + [None] * 20 + ["rare"]
ROWS = [(k, s, f"text {k}", "own", k) for k, s in enumerate(SOURCES)] + [(3, "web", "text 3", "own", 3)] * 18
SCHEMA = "doc_id long, source string, text string, shard string, rank int"


@pytest.mark.parametrize("range_rows", [20, 50_000])
def test_shards_are_equal_mixtures(spark, range_rows):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = sharding.interleaved_shards(docs, 7, range_rows=range_rows)
    assert got.columns == ["doc_id", "source", "text", "rank", "shard", "slot"]
    rows = got.collect()
    assert Counter((r["doc_id"], r["source"], r["text"], r["rank"]) for r in rows) == Counter((r[0], r[1], r[2], r[4]) for r in ROWS)
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(n)) for k, n in sizes.items())
    totals = Counter(r[1] for r in ROWS)
    by_shard = Counter((r["shard"], r["source"]) for r in rows)
    assert all(abs(by_shard[k, s] - n / 7) <= 2 for k in sizes for s, n in totals.items())
    # The order within a shard is shuffled: neither by id nor by source.
    first = sorted((r["slot"], r["doc_id"]) for r in rows if r["shard"] == 0 and r["source"] == "web")
    assert [d for _, d in first] != sorted(d for _, d in first)
    again = sharding.interleaved_shards(docs.repartition(5), 7, range_rows=range_rows)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))
    other = sharding.interleaved_shards(docs, 7, seed=1, range_rows=range_rows)
    assert Counter(map(tuple, other.collect())) != Counter(map(tuple, rows))


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "é", "", 0), (2, None, None, "", 0)], SCHEMA)
    report = {r["doc_id"]: r for r in sharding.shard_report(docs, 40).collect()}
    assert (report[1]["size"], report[1]["text_crc32"], report[1]["slot"]) == (18, zlib.crc32("é".encode()), 0)
    assert (report[2]["size"], report[2]["text_crc32"], report[2]["grown_shard"]) == (16, 0, None)
    assert report[1]["shard"] != report[2]["shard"]
    assert sharding.shard_report(docs.where("false"), 40).count() == 0


def test_written_shards(spark, scratch):
    sharding.write_shards(sharding.interleaved_shards(spark.createDataFrame(ROWS, SCHEMA), 7), f"{scratch}/shards")
    read = spark.read.parquet(f"{scratch}/shards")
    assert read.count() == len(ROWS) and read.select("shard").distinct().count() == 7
