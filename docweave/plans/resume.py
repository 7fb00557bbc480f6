"""Resuming an interrupted answer run from the answer log.

Questions with a logged success keep it; only the others are answered, and
their attempts are appended to an attempts table next to the log, so a second
run after full success calls the model for nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.answerlog import latest_successes, logged_citations
from docweave.plans.answering import answer_questions
from docweave.sources.tables import table_exists

LOG_COLUMNS = [
    "attempt_id", "question_id", "run_id", "attempted_at", "model", "status",
    "answer", "prompt_tokens", "completion_tokens",
]


def effective_log(log: DataFrame, attempts_location: str) -> DataFrame:
    """The given log plus every attempt appended at `attempts_location`."""
    spark = log.sparkSession
    base = log.select(*LOG_COLUMNS)
    if table_exists(spark, attempts_location):
        return base.unionByName(spark.read.parquet(attempts_location).select(*LOG_COLUMNS))
    return base


def resume_answer_batch(
    questions: DataFrame,
    log: DataFrame,
    index: DataFrame,
    embedder,
    attempts_location: str,
    run_id: str,
    model=None,
    **options,
) -> DataFrame:
    """question_id, answer, citations, status, source ('log' or 'new'), attempt_id."""
    spark = questions.sparkSession
    qt = questions.select("question_id", "question")
    full_log = effective_log(log, attempts_location)
    done = latest_successes(full_log).join(qt.select("question_id"), "question_id", "left_semi")
    todo = qt.join(done.select("question_id"), "question_id", "left_anti")
    model_name = getattr(model, "name", "offline-first-line")
    answers = answer_questions(todo, index, embedder, model, **options)
    attempts = answers.select(
        # A run may be resumed under its old name, so its start is part of the id.
        F.xxhash64(F.lit(run_id), F.lit(time.time_ns()), "question_id").alias("attempt_id"),
        "question_id",
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("attempted_at"),
        F.lit(model_name).alias("model"),
        "status",
        "answer",
        F.lit(None).cast("int").alias("prompt_tokens"),
        F.when(F.col("status") == "SUCCESS", F.size(F.split("answer", " "))).cast("int").alias("completion_tokens"),
        "citations",
    )
    # The new attempts are written once, so the model runs once per question.
    staged = f"{attempts_location}_run_{run_id}"
    attempts.write.mode("overwrite").parquet(staged)
    new = spark.read.parquet(staged)
    new.select(*LOG_COLUMNS).write.mode("append").parquet(attempts_location)
    from_log = done.select(
        "question_id",
        "answer",
        logged_citations(F.col("answer")).alias("citations"),
        F.lit("SUCCESS").alias("status"),
        F.lit("log").alias("source"),
        "attempt_id",
    )
    fresh = new.select(
        "question_id", "answer", "citations", "status", F.lit("new").alias("source"),
        F.lit(None).cast("bigint").alias("attempt_id"),
    )
    return from_log.unionByName(fresh)
