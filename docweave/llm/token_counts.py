"""Token counts of every text prefix that ends with a word.

The counts follow one recurrence: the prefix up to word k has as many tokens
as the prefix up to word k-1 plus those of word k. They are stored with the
document, so questions such as "does this text fit?" or "where must it be cut
for this budget?" are lookups in a sorted array; no text is encoded again.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import map_batches, text_bytes
from docweave.llm.encoding import WordEncoder, read_definition


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), and `prefix_tokens`, whose entry k counts the tokens of the first k words.

    Words are runs without ASCII white space. Entry 0 is 0, which is the whole
    answer for null, empty and blank texts. Rows may repeat or lack an id.
    Needs a tokenizer that drops white space.
    """
    definition = read_definition(tokenizer_path)
    if not WordEncoder.of(definition).by_word:
        raise ValueError("the tokenizer does not encode each word by itself")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = WordEncoder.of(definition)
        texts = text_bytes(batch["text"])
        counts = [
            np.fromiter(accumulate((len(ids) // 4 for ids in words), initial=0), np.int64)
            for words in encoder.word_ids(texts)
        ]
        ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
        values = pa.array(np.concatenate([*counts, np.empty(0, np.int64)]))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(ends, values)],
            ["doc_id", "n_bytes", "prefix_tokens"],
        )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(columns, count, "doc_id long, n_bytes long, prefix_tokens array<long>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """The most leading words of a text whose tokens fit the budget."""
    return F.size(F.filter(prefix_tokens, lambda n: n <= budget)) - 1


def cut_to_words(text: Column, n_words: Column) -> Column:
    """The text up to the end of its n-th word, with its own white space; the whole text if it has no more words."""
    pieces = F.regexp_extract_all(text, F.lit(r"[ \t\n\x0B\f\r]*[^ \t\n\x0B\f\r]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), n_words), "")
