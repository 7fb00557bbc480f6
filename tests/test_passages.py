"""Passage search against plain substring tests; all texts are made up."""

from __future__ import annotations

import time

from docweave.operators.matching import find_passages


def test_passages_are_found_wherever_they_stand(spark):
    texts = [
        "the cat sat on the mat and then it slept for a long time", "a cat sat on the mat and then it slept",
        "cat", "", None, "two  spaces and\nlines stay as they are in it", "no blanks", "THE CAT SAT ON THE MAT AND THEN",
    ]
    passages = [
        "at sat on the mat and then it sl", "cat sat on", "cat", "o s", "  ", "", None, "two  spaces and\nlines stay as they",
        "he cat sat on the mat and then it slept for a", "absent words are never found in any text", "on the mat", "on the mat",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    wanted = spark.createDataFrame(list(enumerate(passages)), "item long, text string")
    got = find_passages(docs, wanted, text_col="text", doc_key="doc", passage_id="item", passage_col="text").collect()
    assert sorted(map(tuple, got)) == [
        (i, d) for i, p in enumerate(passages) if p for d, t in enumerate(texts) if t is not None and p in t
    ]


def test_a_long_text_is_split_once(spark):
    text = " ".join(f"word{i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc long, text string")
    wanted = spark.createDataFrame([(1, "word500 word501 word502 word503 word504 word505 word506")], "item long, text string")
    start = time.monotonic()
    got = find_passages(docs, wanted, text_col="text", doc_key="doc", passage_id="item", passage_col="text").collect()
    assert [tuple(row) for row in got] == [(1, 1)]
    # A split for every word of the text takes minutes.
    assert time.monotonic() - start < 30
