"""What happens to stored results and to single rows when something fails."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from docweave.operators.answerlog import logged_citations
from docweave.operators.chunking import TokenizerLength
from docweave.plans.ingest import ingest, trace_files
from docweave.sources.files import scan_files
from docweave.sources.tables import overwrite_table, read_table


def _answers(spark, ids):
    rows = [(i, "q", "a", [], "SUCCESS") for i in ids]
    return spark.createDataFrame(rows, "question_id long, question string, answer string, citations array<string>, status string")


def test_ingest_replaces_named_tables(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.pdf", "w") as file:
        file.write("some words")
    suffix = os.path.basename(scratch).replace("-", "_")
    names = {stage: f"{stage}_{suffix}" for stage in ("raw", "parsed", "chunks")}
    overwrite_table(spark.createDataFrame([("x",)], "old string"), f"{scratch}/stages/raw", names["raw"])
    for _ in range(2):
        ingest(spark, scan_files(spark, f"{scratch}/landing"), f"{scratch}/stages", names=names)
        got = trace_files(*(read_table(spark, name) for name in names.values())).collect()
        assert [tuple(r) for r in got] == [("a.pdf", 1, 1)]


def test_stored_padding_and_truncation_do_not_change_counts(scratch):
    source = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(source, encoding="utf-8") as file:
        definition = json.load(file)
    definition["truncation"] = {"direction": "Right", "max_length": 8, "strategy": "LongestFirst", "stride": 0}
    definition["padding"] = {"strategy": "BatchLongest", "direction": "Right", "pad_to_multiple_of": None, "pad_id": 0, "pad_type_id": 0, "pad_token": "!"}
    with open(f"{scratch}/tokenizer.json", "w", encoding="utf-8") as file:
        json.dump(definition, file)
    pieces = ["one", "one two three four five six seven eight nine ten eleven twelve"]
    assert TokenizerLength(f"{scratch}/tokenizer.json")(pieces) == TokenizerLength(source)(pieces) == [1, 12]


def test_null_answer_has_no_citations(spark):
    df = spark.createDataFrame([(None,), ("see [a-1] and [a-1]",)], "answer string")
    assert [r[0] for r in df.select(logged_citations(F.col("answer"))).collect()] == [[], ["a-1"]]
