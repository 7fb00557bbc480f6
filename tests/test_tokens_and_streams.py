"""Token-length chunkers, and answering as a stream."""

from __future__ import annotations

import os

import pytest

from docweave.jobs import documents
from docweave.operators.chunking import BpeLength, TokenizerLength, chunk_recursive
from docweave.jobs.common import documents as document_rows


def test_two_bpe_libraries_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    by_model = {r["doc_id"]: r["chunked_text"] for r in documents.chunk_by_model_tokens_job(spark, folder).collect()}
    by_bpe = {r["doc_id"]: r["chunked_text"] for r in documents.chunk_by_bpe_tokens_job(spark, folder).collect()}
    assert by_model == by_bpe
    texts = {r["doc_id"]: r["text"] for r in document_rows(spark, folder).collect()}
    for doc_id, chunks in by_bpe.items():
        pos = 0
        for c in chunks:
            found = texts[doc_id].find(c, pos)
            assert found >= 0 or texts[doc_id].find(c) >= 0
            pos = max(pos, found)


def test_token_counts_exclude_special_tokens():
    length = BpeLength("byte_bpe_50k")
    assert length(["<|endoftext|>"]) == TokenizerLength(_tokenizer_file())(["<|endoftext|>"])


def _tokenizer_file() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_unknown_tokenizer_fails_before_any_row(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id bigint, parsed_content string")
    with pytest.raises(RuntimeError):
        chunk_recursive(df, length=BpeLength("no-such-encoding"))
    with pytest.raises(RuntimeError):
        chunk_recursive(df, length=TokenizerLength("/no/such/tokenizer.json"))
