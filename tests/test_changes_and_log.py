"""File-change merge, quarantine and the answer log, on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import re

from docweave.operators.answerlog import audit_citations, merge_answer_attempts, questions_to_retry

R = "file:/lake/landing/"
LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
EVENT_SCHEMA = (
    "change_id bigint, path string, event_type string, modificationTime timestamp, "
    "received_at timestamp, length bigint, content binary"
)


def t(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, day, 0, 0, sec)


def _tables(spark):
    # A made-up listing and event stream covering each merge rule.
    listing = spark.createDataFrame(
        [
            (R + "a.pdf", t(1), 1, bytearray(b"A")),
            (R + "b.pdf", t(1), 1, bytearray(b"B")),
            (R + "c.pdf", t(5), 1, bytearray(b"C")),
            (R + "d.pdf", t(1), 1, bytearray(b"D")),
            (R + "e.pdf", t(1), 1, bytearray(b"E")),
        ],
        LISTING_SCHEMA,
    )
    ev = [
        (1, R + "a.pdf", "modified", t(2), t(9), 2, bytearray(b"A2")),  # update
        (1, R + "a.pdf", "modified", t(2), t(9), 2, bytearray(b"A2")),  # redelivered copy
        (2, R + "b.pdf", "deleted", t(3), t(3), None, None),  # remove
        (3, R + "c.pdf", "modified", t(4), t(4), 2, bytearray(b"C0")),  # restored old copy: listing wins
        (4, R + "d.pdf", "modified", t(2), t(2), 1, bytearray(b"D")),  # no-op rewrite
        (5, R + "e.pdf", "deleted", t(2), t(2), None, None),
        (6, R + "e.pdf", "created", t(3), t(2), 1, bytearray(b"E")),  # delete then identical re-create
        (7, R + "n.pdf", "created", t(2), t(1), 1, bytearray(b"N")),  # new file, arrived early
        (8, R + "n.pdf", "modified", t(2), t(8), 2, bytearray(b"N8")),  # same time, larger id wins
        (9, R + "x.pdf", "deleted", t(2), t(2), None, None),  # never seen
        (10, R + "a.pdf", "touched", t(7), t(7), 1, bytearray(b"?")),  # unknown type
        (11, R + "a.pdf", "modified", t(8), t(8), None, None),  # write without bytes
    ]
    return listing, spark.createDataFrame(ev, EVENT_SCHEMA)


LOG_SCHEMA = (
    "attempt_id bigint, question_id bigint, run_id string, attempted_at timestamp, model string, "
    "status string, answer string, prompt_tokens int, completion_tokens int"
)


def test_answer_log(spark):
    # Attempts, answers and citations are made up for the test.
    log = spark.createDataFrame(
        [
            (1, 10, "r1", t(1), "m", "ERROR: timeout", None, 5, None),
            (2, 10, "r1", t(2), "m", "SUCCESS", "ok [a.pdf-0] and [b c.pdf-12] [a.pdf-0] [nope]", 5, 3),
            (2, 10, "r1", t(2), "m", "SUCCESS", "ok [a.pdf-0] and [b c.pdf-12] [a.pdf-0] [nope]", 5, 3),
            (3, 10, "r2", t(1), "m", "ERROR: late", None, 5, None),
            (4, 20, "r1", t(3), "m", "ERROR: x", None, 5, None),
            (5, 20, "r1", t(3), "m", "ERROR: y", None, 5, None),
            (6, 99, "r1", t(3), "m", "SUCCESS", "", 5, 0),
        ],
        LOG_SCHEMA,
    )
    merged = {r["question_id"]: r for r in merge_answer_attempts(log).collect()}
    assert merged[10]["attempt_id"] == 2 and merged[10]["attempts"] == 3 and merged[10]["first_at"] == t(1)
    assert merged[20]["attempt_id"] == 5 and merged[20]["status"] == "ERROR: y"
    assert merged[99]["attempts"] == 1

    questions = spark.createDataFrame(
        [(10, "q"), (20, "q2"), (30, "q3"), (40, " "), (50, None)], "question_id bigint, question string"
    )
    retry = sorted((r["question_id"], r["attempts"], r["last_status"]) for r in questions_to_retry(questions, log).collect())
    assert retry == [(20, 2, "ERROR: y"), (30, 0, None)]

    chunks = spark.createDataFrame(
        [("x/a.pdf", 0), ("y/b c.pdf", 11)], "path string, chunk_index int"
    )
    audit = sorted((r["attempt_id"], r["position"], r["label"], r["valid"]) for r in audit_citations(log, chunks).collect())
    assert audit == [(2, 0, "a.pdf-0", True), (2, 1, "b c.pdf-12", False), (2, 2, "a.pdf-0", True)]
