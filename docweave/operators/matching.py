"""Exact passage search over a document table, as joins.

Finds, for every passage, the documents whose text contains it verbatim
(case-sensitive). Words between two spaces of a passage stand between two
spaces in every text that holds it, so a run of such words, the anchor, is
looked up by hash among the word runs of the documents. Only the documents
that share a passage's anchor are searched for the whole passage. Passages
too short to have an anchor are searched for in every text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_WORDS = 5


def _runs(words, length: int):
    """Column: hashes of all runs of `length` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, length)))


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    *,
    text_col: str,
    doc_key: str,
    passage_id: str,
    passage_col: str,
) -> DataFrame:
    """Distinct rows (passage_id, doc_key) for every passage found in a document's text.

    Empty and null passages, and null texts, never match.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(doc_key).alias("_doc"), F.col(text_col).alias("_text"))
    words = F.split("_passage", " ")
    inner = F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0)))
    wanted = passages.where(F.length(passage_col) > 0).select(
        F.col(passage_id).alias("_id"), F.col(passage_col).alias("_passage")
    ).withColumn("_inner", inner).withColumn("_length", F.least(F.size("_inner"), F.lit(ANCHOR_WORDS)))
    lengths = {r[0] for r in wanted.select("_length").distinct().collect()}

    anchors = wanted.where("_length > 0").select(
        "_id", "_passage", "_length", F.xxhash64(F.slice("_inner", F.lit(1), F.col("_length"))).alias("_hash")
    )
    # The words are a column of their own, so a text is split once and not again for each of its runs.
    split = texts.select("_doc", F.split("_text", " ").alias("_words"))
    found = None
    for length in sorted(lengths - {0}):
        runs = split.select("_doc", F.explode(F.array_distinct(_runs(F.col("_words"), length))).alias("_hash"))
        candidates = runs.join(anchors.where(F.col("_length") == length), "_hash").select("_doc", "_id", "_passage")
        found = candidates if found is None else found.unionByName(candidates)
    holders = texts.join(wanted.where("_length = 0"), F.contains("_text", "_passage")).select("_doc", "_id")
    if found is not None:
        exact = found.join(texts, "_doc").where(F.contains("_text", "_passage")).select("_doc", "_id")
        holders = exact.unionByName(holders) if 0 in lengths else exact
    return holders.select(F.col("_id").alias(passage_id), F.col("_doc").alias(doc_key)).distinct()
