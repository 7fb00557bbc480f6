"""Requests that fail are sent again until they are settled, and no others."""

from __future__ import annotations

import json
import os
from docweave.jobs.common import read_input
from docweave.plans.rounds import answer_in_rounds, model_sender, recorded_sender

SCHEMA = "question_id long, question string, context string, labels array<string>"


def test_a_model_that_fails_twice_answers_in_the_end(spark, scratch):
    """All questions are made up; the third call for each is answered."""
    calls = f"{scratch}/calls"
    os.mkdir(calls)

    class Flaky:
        name = "flaky"

        def complete(self, rows, max_tokens):
            replies = []
            for question in rows["question"]:
                before = sum(name.startswith(f"{question}-") for name in os.listdir(calls))
                open(f"{calls}/{question}-{before}", "w").close()
                replies.append("see [a-0]" if before >= 2 or question == "q0" else RuntimeError("busy"))
            return replies

    rows = [(k, f"q{k}", "", ["a-0", "b-1"]) for k in range(5)] + [(9, None, "", [])]
    contexts, send, place = spark.createDataFrame(rows, SCHEMA), model_sender(Flaky()), f"{scratch}/rounds"
    first = {r["question_id"]: r for r in answer_in_rounds(contexts, send, place, rounds=1).collect()}
    assert first[0]["citations"] == ["a-0"] and first[1]["status"] == "ERROR: busy" and first[1]["calls"] == 1
    for _ in range(2):
        got = {r["question_id"]: r for r in answer_in_rounds(contexts, send, place).collect()}
        assert [(got[k]["status"], got[k]["calls"]) for k in range(5)] == [("SUCCESS", 1)] + [("SUCCESS", 3)] * 4
        assert (got[9]["calls"], got[9]["answer"], got[9]["status"][:6]) == (0, None, "ERROR:")
        assert len(os.listdir(calls)) == 1 + 4 * 3


def test_texts_of_replies(spark, scratch):
    """Made-up replies, some of them broken on purpose."""
    good = '{"choices": [{"message": {"content": %s}}], "usage": {}}'
    bodies = [good % '"a\\n[x-1]"', good % '""', good % "null", good % "5", good % '{"a": 1}', good[:-4] % '"cut"', "<html>", "[]", None, '{"choices": []}']
    contexts = spark.createDataFrame([(k, "q", "", ["x-1"]) for k in range(len(bodies))], SCHEMA)
    replies = [(k, k, 1, 200, body) for k, body in enumerate(bodies)] + [(99, 0, 1, 500, None)]
    replies = spark.createDataFrame(replies, "reply_id long, question_id long, call_no int, http_status int, body string")
    got = answer_in_rounds(contexts, recorded_sender(replies), f"{scratch}/rounds").collect()
    assert {r["question_id"]: r["answer"] for r in got} == {0: "a\n[x-1]", 1: "", **dict.fromkeys(range(2, len(bodies)))}
    assert all(r["calls"] == 1 and (r["status"] == "SUCCESS") == (r["question_id"] < 2) for r in got)
