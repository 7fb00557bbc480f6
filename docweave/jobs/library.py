"""Jobs over the document library landed as a binary file listing (`doc_files`).

The library index is built from the listing's chunk table: the listing is
filtered by the scan's file rule, parsed with the text extractor, split by
the recursive rule in characters (1024 / 256) and indexed with the offline
hashing embedder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.jobs.common import library_index, read_input
from docweave.operators.embedding import DEFAULT_EMBEDDER
from docweave.operators.parsing import parse_documents, parse_errors, parsed_documents
from docweave.plans.answering import answer_and_store, answer_question
from docweave.session import new_work_dir
from docweave.sources.tables import overwrite_table

DEFAULT_QUESTION = "Which gifts may be accepted under the code of conduct?"


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "questions").select("question_id", "question")


def answer_question_batch_job(spark: SparkSession, data_dir: str, n_tasks: int | None = None) -> DataFrame:
    """Answer every question from the library index; the answers are stored and read back."""
    index, work = library_index(spark, data_dir)
    return answer_and_store(questions(spark, data_dir), index, DEFAULT_EMBEDDER, f"{work}/answers", n_tasks=n_tasks)


def answer_single_question_job(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION) -> DataFrame:
    index, _ = library_index(spark, data_dir)
    return answer_question(spark, question, index, DEFAULT_EMBEDDER)


def build_chunk_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    index, _ = library_index(spark, data_dir)
    return index


def _parse_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row parsed once (paths as stored) and saved as the parse stage."""
    location = f"{new_work_dir(spark, 'parse')}/parse_stage"
    overwrite_table(parse_documents(read_input(spark, data_dir, "doc_files")), location)
    return spark.read.parquet(location)


def parse_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_stage(spark, data_dir)


def parse_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that failed to parse, saved to an errors table."""
    location = f"{new_work_dir(spark, 'parse-errors')}/errors"
    overwrite_table(parse_errors(_parse_stage(spark, data_dir)), location)
    return spark.read.parquet(location)


def parsed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that parsed, saved as the parsed stage table."""
    location = f"{new_work_dir(spark, 'parsed')}/parsed"
    overwrite_table(parsed_documents(_parse_stage(spark, data_dir)), location)
    return spark.read.parquet(location)


# Equivalent SQL (DuckDB), over the input tables as views of the same names.

PARSE_DOCUMENTS_SQL = r"""
WITH d AS (SELECT path, modificationTime, length, try(decode(content)) AS text FROM doc_files)
SELECT path, modificationTime, length,
       CASE WHEN text IS NOT NULL THEN CAST(len(string_split(text, chr(12))) AS INTEGER) END AS num_pages,
       coalesce(replace(text, chr(12), chr(10)), '') AS parsed_content,
       CASE WHEN text IS NOT NULL THEN 'SUCCESS' ELSE 'ERROR: the bytes are not valid UTF-8 text' END AS parser_status
FROM d"""

PARSE_ERRORS_SQL = (
    "SELECT path, 'parse' AS stage, parser_status AS status FROM (" + PARSE_DOCUMENTS_SQL + ") WHERE parser_status <> 'SUCCESS'"
)

PARSED_DOCUMENTS_SQL = (
    "SELECT path, modificationTime, length, num_pages, parsed_content FROM (" + PARSE_DOCUMENTS_SQL
    + ") WHERE parser_status = 'SUCCESS'"
)
