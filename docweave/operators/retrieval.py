"""Retrieval: questions against the index, as joins.

`knn_join` gives the exact top k index entries of every question, scored by
`search.topk_join`. Equal question texts are embedded and searched once and
get the same hits under each question id. `similarity_search` is the same for
one question string.

Hits: question_id, rank (from 1), chunk_id, score, chunked_text, sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.embedding import embed_text
from docweave.operators.search import topk_join

DEFAULT_K = 4


def text_key(text):
    """Content key of a text: its MD5 hex (null for null text)."""
    return F.md5(text)


def embed_questions(questions: DataFrame, embedder, text_col: str = "question") -> DataFrame:
    """Distinct non-null question texts with their key and embedding."""
    texts = questions.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("_text")).distinct()
    return embed_text(texts.withColumn("_tkey", text_key(F.col("_text"))), "_text", embedder)


def attach_chunks(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Join chunk text and sources to hits."""
    return hits.join(index.select("chunk_id", "chunked_text", "sources"), "chunk_id")


def knn_join(
    questions: DataFrame,
    index: DataFrame,
    embedder,
    k: int = DEFAULT_K,
    id_col: str = "question_id",
    text_col: str = "question",
) -> DataFrame:
    """Exact top k index entries for every question row (none for empty vectors)."""
    qv = embed_questions(questions, embedder, text_col)
    by_text = topk_join(
        qv, index.select("chunk_id", "embedding"), k, query_id="_tkey", item_id="chunk_id"
    )
    keyed = questions.select(F.col(id_col), text_key(F.col(text_col)).alias("_tkey")).where(
        F.col("_tkey").isNotNull()
    )
    hits = keyed.join(by_text, "_tkey", "inner").drop("_tkey")
    return attach_chunks(hits, index).select(
        id_col, "rank", "chunk_id", "score", "chunked_text", "sources"
    )


def question_frame(spark: SparkSession, question: str | None, question_id: int = 0) -> DataFrame:
    return spark.createDataFrame([(question_id, question)], "question_id bigint, question string")


def similarity_search(index: DataFrame, question: str | None, embedder, k: int = DEFAULT_K) -> DataFrame:
    """The k entries most similar to one question text."""
    q = question_frame(index.sparkSession, question)
    return knn_join(q, index, embedder, k).select("rank", "chunk_id", "score", "chunked_text", "sources")


def knn_join_per_document(
    questions: DataFrame,
    chunks: DataFrame,
    embedder,
    k: int = DEFAULT_K,
    id_col: str = "question_id",
    text_col: str = "question",
) -> DataFrame:
    """Top k distinct chunks of each document for every question.

    `chunks` has path, chunk_index, chunked_text and chunk_id. A chunk's
    position is its smallest index in the path. Every document's chunks are
    scored inside one block, so the per-document ranking needs no merge.
    Output: question_id, path, rank, chunk_id, score, chunk_index.
    """
    per_doc = chunks.groupBy("path", "chunk_id").agg(
        F.min("chunk_index").cast("int").alias("chunk_index"), F.min("chunked_text").alias("chunked_text")
    )
    texts = chunks.select("chunk_id", "chunked_text").dropDuplicates(["chunk_id"])
    vectors = embed_text(texts, "chunked_text", embedder).select("chunk_id", "embedding")
    items = per_doc.join(vectors, "chunk_id").select(
        F.concat_ws("\u0000", "path", "chunk_id").alias("_item"), "path", "embedding", "chunk_id"
    )
    qv = embed_questions(questions, embedder, text_col)
    ranked = topk_join(qv, items, k, query_id="_tkey", item_id="_item", scope_col="path")
    keyed = questions.select(F.col(id_col), text_key(F.col(text_col)).alias("_tkey")).where(
        F.col("_tkey").isNotNull()
    )
    hits = keyed.join(ranked, "_tkey").drop("_tkey")
    hits = hits.withColumn("chunk_id", F.substring_index("_item", "\u0000", -1)).drop("_item")
    return hits.join(per_doc.select("path", "chunk_id", "chunk_index"), ["path", "chunk_id"]).select(
        id_col, "path", "rank", "chunk_id", "score", "chunk_index"
    )
