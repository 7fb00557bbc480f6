"""Answering questions as they arrive, as a restartable stream.

Each micro-batch answers only the question ids not stored yet and appends
them, so a replayed batch after a stop neither calls the model again for a
stored question nor stores it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docweave.plans.answering import answer_and_store
from docweave.streaming.ingest import ANY_AGE

QUESTION_SCHEMA = "question_id bigint, batch string, asked_by string, asked_at timestamp, question string"


def question_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Questions read as a stream from Parquet files at `path` (a folder or a glob)."""
    reader = spark.readStream.schema(QUESTION_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_answer_stream(
    questions: DataFrame,
    index: DataFrame,
    embedder,
    answers_location: str,
    checkpoint: str,
    model=None,
    available_now: bool = True,
    **options,
) -> StreamingQuery:
    """Start answering; every batch stores its new answers once."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        qt = batch.select("question_id", "question").dropDuplicates(["question_id"])
        answer_and_store(qt, index, embedder, answers_location, model, **options)

    writer = questions.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
