"""The answer log: attempts of answer runs, reduced and checked.

Log rows: attempt_id, question_id, run_id, attempted_at, model, status
('SUCCESS' or 'ERROR: ...'), answer, prompt_tokens, completion_tokens. A row
written twice repeats the whole row, so attempts are deduplicated by
attempt_id. "Latest" means the greatest attempted_at, then attempt_id.
Every reduction is one grouped aggregation with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import has_visible_text

SUCCESS = "SUCCESS"
# A citation is '[' + name + '-' + digits + ']' where the name holds no bracket.
CITATION_PATTERN = r"\[[^\[\]]*-[0-9]+\]"


def distinct_attempts(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["attempt_id"])


def _is_success():
    return F.col("status").eqNullSafe(F.lit(SUCCESS))


def merge_answer_attempts(log: DataFrame) -> DataFrame:
    """One current result per question: the latest success, else the latest attempt."""
    a = distinct_attempts(log)
    rank = F.struct(_is_success().cast("int"), F.col("attempted_at"), F.col("attempt_id"))
    return (
        a.groupBy("question_id")
        .agg(
            F.max_by(F.struct("attempt_id", "status", "answer", "model"), rank).alias("w"),
            F.count("attempt_id").alias("attempts"),
            F.min("attempted_at").alias("first_at"),
        )
        .select(
            "question_id", "w.attempt_id", "w.status", "w.answer", "w.model",
            F.col("attempts").cast("bigint"), "first_at",
        )
    )


def latest_successes(log: DataFrame) -> DataFrame:
    """Per question, its latest successful attempt: question_id, attempt_id, answer."""
    s = distinct_attempts(log).where(_is_success())
    return s.groupBy("question_id").agg(
        F.max_by(F.struct("attempt_id", "answer"), F.struct("attempted_at", "attempt_id")).alias("w")
    ).select("question_id", "w.attempt_id", "w.answer")


def questions_to_retry(questions: DataFrame, log: DataFrame) -> DataFrame:
    """Answerable questions with no successful attempt: question_id, attempts, last_status."""
    per_q = distinct_attempts(log).groupBy("question_id").agg(
        F.count("attempt_id").alias("attempts"),
        F.max_by("status", F.struct("attempted_at", "attempt_id")).alias("last_status"),
        F.max(_is_success().cast("int")).alias("_ok"),
    )
    q = questions.where(has_visible_text(F.col("question"))).select("question_id")
    return (
        q.join(per_q, "question_id", "left")
        .where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
        .select(
            "question_id",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_status",
        )
    )


def logged_citations(answer) -> "F.Column":
    """Distinct texts between '[' and the next ']', in order of first appearance; none in a null answer."""
    found = F.array_distinct(F.regexp_extract_all(answer, F.lit(r"\[([^\]]*)\]"), 1))
    return F.coalesce(found, F.array().cast("array<string>"))


def citation_rows(log: DataFrame) -> DataFrame:
    """Citations of logged successful answers: attempt_id, position, question_id, label, name, index."""
    a = distinct_attempts(log).where(_is_success() & F.col("answer").isNotNull())
    found = a.select(
        "attempt_id",
        "question_id",
        F.posexplode(F.regexp_extract_all("answer", F.lit(CITATION_PATTERN), 0)).alias("position", "m"),
    )
    inner = F.expr("substring(m, 2, char_length(m) - 2)")
    return found.select(
        "attempt_id",
        F.col("position").cast("int").alias("position"),
        "question_id",
        inner.alias("label"),
        F.regexp_extract(inner, r"^(.*)-([0-9]+)$", 1).alias("name"),
        F.regexp_extract(inner, r"^(.*)-([0-9]+)$", 2).alias("index"),
    )


def audit_citations(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Whether each cited label names an existing file and chunk of the library.

    `chunks` is a chunk table (path, chunk_index, ...); a label is valid when
    some file with that name (text after the last '/') has that chunk index.
    """
    catalog = chunks.select(
        F.substring_index("path", "/", -1).alias("name"), F.col("chunk_index").cast("string").alias("index")
    ).distinct().withColumn("_exists", F.lit(True))
    cites = citation_rows(log)
    return cites.join(catalog, ["name", "index"], "left").select(
        "attempt_id", "position", "question_id", "label", F.coalesce("_exists", F.lit(False)).alias("valid")
    )
