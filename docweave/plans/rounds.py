"""Answering in rounds: requests that fail are kept and sent again until every question is settled.

The outcome of each round is stored as its own version of a table, `version=1`
for the first. The next round sends only the requests that the stored one left
open, so no settled question is sent twice, and a run that stops between rounds
goes on where it stopped.

`send` maps requests (question_id, question, context, labels, prompt, call_no)
to one row each of `OUTCOME` columns. `model_sender` sends to a model plug-in,
`recorded_sender` to a table of recorded replies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.generation import (
    DEFAULT_MAX_TOKENS,
    NULL_QUESTION_STATUS,
    SUCCESS,
    cited_labels,
    generate,
    spread_requests,
)
from docweave.operators.prompting import DEFAULT_TEMPLATE, render_prompt
from docweave.sources.tables import committed_versions, read_version, version_location, write_version

ROUNDS = 6
OUTCOME = ["question_id", "answer", "status", "http_status", "settled"]


def model_sender(model, max_tokens: int = DEFAULT_MAX_TOKENS, n_tasks: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """Send to a model; a request is settled once it is answered."""

    def send(requests: DataFrame) -> DataFrame:
        replies = generate(spread_requests(requests, n_tasks), model, max_tokens)
        return replies.select(
            "question_id", "answer", "status", F.lit(None).cast("int").alias("http_status"), (F.col("status") == SUCCESS).alias("settled")
        )

    return send


def reply_text(body: Column) -> Column:
    """The text of a chat completion; null for anything but a JSON object with a string in that place."""
    content = F.try_variant_get(F.try_parse_json(body), "$.choices[0].message.content", "variant")
    return F.when(F.schema_of_variant(content) == "STRING", F.try_variant_get(content, "$", "string"))


def recorded_sender(replies: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answer the n-th request for a question with its recorded reply `call_no` n, the first of several.

    A missing reply counts as a failed connection. Failed connections, busy
    servers (429) and server errors leave a request open; any other reply settles it.
    """
    reply = F.min_by(F.struct("http_status", "body"), "reply_id").alias("reply")
    recorded = replies.groupBy("question_id", "call_no").agg(reply).select("question_id", "call_no", "reply.*")

    def send(requests: DataFrame) -> DataFrame:
        code = F.col("http_status")
        got = requests.join(recorded, ["question_id", "call_no"], "left")
        got = got.withColumn("answer", F.when(code == 200, reply_text(F.col("body"))))
        trouble = F.when(code.isNull(), "no connection").when(code == 200, "the reply holds no text")
        trouble = trouble.otherwise(F.concat(F.lit("HTTP status "), code.cast("string")))
        status = F.when(F.col("answer").isNotNull(), SUCCESS).otherwise(F.concat(F.lit("ERROR: "), trouble))
        again = code.isNull() | (code == 429) | code.between(500, 599)
        return got.select("question_id", "answer", status.alias("status"), "http_status", (~again).alias("settled"))

    return send


def answer_in_rounds(
    contexts: DataFrame,
    send: Callable[[DataFrame], DataFrame],
    location: str,
    rounds: int = ROUNDS,
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """question_id, answer, labels, citations, status, calls and http_status of every question.

    `contexts` (question_id, question, context, labels) is read in each round,
    so pass a stored table with one row per id. After `rounds` rounds, those of
    earlier runs at `location` included, open requests keep their last error.
    Null questions are never sent.
    """
    spark = contexts.sparkSession
    requests = render_prompt(contexts.where(F.col("question").isNotNull()), template)
    done = len(committed_versions(spark, location))
    for number in range(done + 1, rounds + 1):
        waiting = requests
        if number > 1:
            still_open = read_version(spark, location, number - 1).where(~F.col("settled"))
            if still_open.isEmpty():
                break
            waiting = requests.join(still_open.select("question_id"), "question_id", "left_semi")
        sent = send(waiting.withColumn("call_no", F.lit(number))).select(*OUTCOME, F.lit(number).alias("calls"))
        write_version(sent, location, number)
    stored = [version_location(location, n) for n in committed_versions(spark, location)]
    last = F.max_by(F.struct("answer", "status", "http_status", "calls"), "calls").alias("last")
    outcomes = spark.read.parquet(*stored).groupBy("question_id").agg(last).select("question_id", "last.*")
    return contexts.select("question_id", "labels").join(outcomes, "question_id", "left").select(
        "question_id",
        "answer",
        "labels",
        cited_labels(F.col("answer"), F.col("labels")).alias("citations"),
        F.coalesce("status", F.lit(NULL_QUESTION_STATUS)).alias("status"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        "http_status",
    )
