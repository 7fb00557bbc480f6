"""Jobs against their equivalent SQL on the small data folder."""

from __future__ import annotations

import os

import pytest
from docweave.jobs import documents as D
from tests.sql_check import assert_same

DOC_CASES = [
    ("chunk_by_words", D.chunk_by_words_job, D.CHUNK_BY_WORDS_SQL),
    ("explode_chunks", D.explode_chunks_job, D.EXPLODE_CHUNKS_SQL),
    ("chunk_ids", D.chunk_ids_job, D.CHUNK_IDS_SQL),
    ("unique_chunks", D.unique_chunks_job, D.UNIQUE_CHUNKS_SQL),
    ("embed_text_hashed", D.embed_text_hashed_job, D.EMBED_TEXT_HASHED_SQL),
    ("knn_join", D.knn_join_job, D.KNN_JOIN_SQL),
    ("similarity_search", D.similarity_search_job, D.SIMILARITY_SEARCH_SQL),
    ("assemble_context", D.assemble_context_job, D.ASSEMBLE_CONTEXT_SQL),
    ("generate_offline", D.generate_offline_job, D.GENERATE_OFFLINE_SQL),
    ("answer_benchmark_over_documents", D.answer_benchmark_over_documents_job, D.ANSWER_BENCHMARK_OVER_DOCUMENTS_SQL),
    ("benchmark_retrieval_hits", D.benchmark_retrieval_hits_job, D.BENCHMARK_RETRIEVAL_HITS_SQL),
    ("knn_join_per_document", D.knn_join_per_document_job, D.KNN_JOIN_PER_DOCUMENT_SQL),
    ("answer_conversation_questions", D.answer_conversation_questions_job, D.ANSWER_CONVERSATION_QUESTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", DOC_CASES, ids=[c[0] for c in DOC_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_jobs(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    assert_same(job(spark, folder), folder, sql, ["documents", "benchmark", "conversations"])
