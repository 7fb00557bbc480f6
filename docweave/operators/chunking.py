"""Chunking: document text to overlapping chunks, and the chunk table.

Two chunkers fill the same staged shape, the input's key columns plus
`chunked_text array<string>` and `chunker_status`:

- `chunk_by_words`: windows of whole words, built from Spark expressions only.
- `chunk_recursive`: the recursive separator rule of `splitting`, measured in
  characters or tokens, run in an Arrow-batched Python stage with the
  tokenizer loaded once per Python worker.

Null text is an error row; empty or blank text is a success without chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from docweave.functions.frames import sliced
from docweave.functions.text import words
from docweave.operators.splitting import char_lengths, split_recursive
from docweave.session import ship_package

DEFAULT_SIZE = 1024
DEFAULT_OVERLAP = 256
SUCCESS = "SUCCESS"
NULL_TEXT_STATUS = "ERROR: the document text is null"


def _check(size: int, overlap: int) -> None:
    if not (isinstance(size, int) and isinstance(overlap, int) and 0 <= overlap < size):
        raise ValueError(f"need integers with 0 <= overlap < size, got size={size}, overlap={overlap}")


def _windows_of(w, size: int, overlap: int):
    """Column: word windows of a word-array column `w`."""
    n = F.size(w)
    starts = F.sequence(F.lit(0), F.greatest(n - F.lit(overlap + 1), F.lit(0)), F.lit(size - overlap))
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(
        F.transform(starts, lambda s: F.array_join(F.slice(w, s + 1, size), " "))
    )


def chunk_by_words(
    docs: DataFrame,
    text_col: str = "parsed_content",
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
) -> DataFrame:
    """Word windows: chunks start every `size - overlap` words and hold up to `size` words.

    With n words, starts run from 0 up to the largest multiple of the step not
    above max(n - overlap - 1, 0); words are rejoined by one space.
    """
    _check(size, overlap)
    text = F.col(text_col)
    # The word array is its own column, referenced several times, so the
    # optimizer keeps it computed once per row instead of inside the lambda.
    with_words = docs.withColumn("_words", words(text))
    w = F.col("_words")
    return with_words.withColumns(
        {
            "chunked_text": F.when(w.isNull(), F.array().cast("array<string>")).otherwise(_windows_of(w, size, overlap)),
            "chunker_status": F.when(text.isNull(), F.lit(NULL_TEXT_STATUS)).otherwise(F.lit(SUCCESS)),
        }
    ).drop(text_col, "_words")


# Length functions -----------------------------------------------------------


class CharLength:
    """Length in Unicode code points."""

    id = "chars"

    def validate(self) -> None:
        return None

    def __call__(self, pieces: Sequence[str]) -> list[int]:
        return char_lengths(pieces)


_LOADED: dict[str, object] = {}


class TokenizerLength:
    """Token count of a Hugging Face `tokenizers` model, special tokens excluded.

    `source` is the path of a `tokenizer.json` file or a model name on the
    Hugging Face hub. The tokenizer is loaded once per Python worker.
    """

    def __init__(self, source: str) -> None:
        self.source = source
        self.id = f"tokenizer:{source}"

    def _load(self):
        tok = _LOADED.get(self.id)
        if tok is None:
            from tokenizers import Tokenizer

            if os.path.exists(self.source):
                tok = Tokenizer.from_file(self.source)
            else:
                tok = Tokenizer.from_pretrained(self.source)
            tok.encode_special_tokens = True
            # Files may store a length limit or padding, which would change the counts.
            tok.no_truncation()
            tok.no_padding()
            _LOADED[self.id] = tok
        return tok

    def validate(self) -> None:
        try:
            self._load()
        except Exception as exc:
            raise RuntimeError(f"cannot load the tokenizer {self.source!r}: {exc}") from exc

    def __call__(self, pieces: Sequence[str]) -> list[int]:
        if not pieces:
            return []
        enc = self._load().encode_batch(list(pieces), add_special_tokens=False)
        return [len(e.ids) for e in enc]


# Split pattern of the offline byte-pair vocabularies.
OFFLINE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Offline byte-pair vocabularies by name: file of ranks in the folder that TOKENIZER_DIR names.
OFFLINE_BPE_FILES = {
    "byte_bpe_50k": "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k": "byte_bpe_multi_50k.tiktoken",
}


def load_bpe(name: str):
    """A tiktoken encoding by encoding name, model name, or offline vocabulary name."""
    import tiktoken

    if name in OFFLINE_BPE_FILES:
        import base64

        with open(os.path.join(os.environ["TOKENIZER_DIR"], OFFLINE_BPE_FILES[name]), "rb") as fh:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in fh if line.strip())}
        return tiktoken.Encoding(name, pat_str=OFFLINE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    try:
        return tiktoken.get_encoding(name)
    except (KeyError, ValueError):
        return tiktoken.encoding_for_model(name)


class BpeLength:
    """Token count under a named byte-pair encoding (tiktoken), without special tokens."""

    def __init__(self, name: str) -> None:
        self.name = name
        self.id = f"bpe:{name}"

    def _load(self):
        enc = _LOADED.get(self.id)
        if enc is None:
            enc = load_bpe(self.name)
            _LOADED[self.id] = enc
        return enc

    def validate(self) -> None:
        try:
            self._load()
        except Exception as exc:
            raise RuntimeError(f"unknown byte-pair encoding {self.name!r}: {exc}") from exc

    def __call__(self, pieces: Sequence[str]) -> list[int]:
        if not pieces:
            return []
        return [len(t) for t in self._load().encode_ordinary_batch(list(pieces), num_threads=1)]


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread rows over at least `min_partitions` tasks before a costly stage.

    Inputs that already have enough partitions are left alone, so large scans
    keep their own split and pay no extra shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism * 2
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def chunk_recursive(
    docs: DataFrame,
    text_col: str = "parsed_content",
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    length=None,
    spread_key: str | None = None,
) -> DataFrame:
    """Recursive separator split of every document; keeps all other columns.

    `length` measures a piece: `CharLength()` (default), `TokenizerLength(...)`
    or `BpeLength(...)`. It is checked on the driver first, so a tokenizer that
    cannot be loaded fails the job before any row is made.
    """
    _check(size, overlap)
    length = length or CharLength()
    length.validate()
    ship_package(docs.sparkSession)
    keep = [c for c in docs.columns if c != text_col]
    in_fields = {f.name: f for f in docs.schema.fields}
    out_schema = StructType(
        [in_fields[c] for c in keep]
        + [
            StructField("chunked_text", ArrayType(StringType()), True),
            StructField("chunker_status", StringType(), True),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text_col):
            chunks_out, status_out = [], []
            for text in batch.column(text_col).to_pylist():
                if text is None:
                    chunks_out.append([])
                    status_out.append(NULL_TEXT_STATUS)
                    continue
                try:
                    chunks_out.append(split_recursive(text, size, overlap, length))
                    status_out.append(SUCCESS)
                except Exception as exc:
                    chunks_out.append([])
                    status_out.append(f"ERROR: {exc}")
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep]
                + [pa.array(chunks_out, pa.list_(pa.string())), pa.array(status_out, pa.string())],
                names=keep + ["chunked_text", "chunker_status"],
            )

    source = docs.select(*keep, text_col)
    if spread_key:
        # One task per core is enough to go without a shuffle of all texts.
        source = spread(source, spread_key, docs.sparkSession.sparkContext.defaultParallelism)
    return source.mapInArrow(run, out_schema)


# The chunk table ------------------------------------------------------------


def chunk_errors(staged: DataFrame, key_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Documents whose chunker status is not exactly SUCCESS."""
    return staged.where(~F.col("chunker_status").eqNullSafe(F.lit(SUCCESS))).select(
        *key_cols, F.lit("chunk").alias("stage"), F.col("chunker_status").alias("status")
    )


def explode_chunks(staged: DataFrame, key_cols: Sequence[str] = ("path",)) -> DataFrame:
    """One row per chunk of every successful document, with its 0-based position.

    The outer form of posexplode is used so that the optimizer does not infer
    a `size(chunked_text) > 0` filter and push a second copy of the whole
    chunking expression below it; empty arrays are dropped afterwards.
    """
    return (
        staged.where(F.col("chunker_status").eqNullSafe(F.lit(SUCCESS)))
        .select(*key_cols, F.posexplode_outer("chunked_text").alias("chunk_index", "chunked_text"))
        .where(F.col("chunk_index").isNotNull())
        .withColumn("chunk_index", F.col("chunk_index").cast("int"))
    )


def chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add the content address of each chunk: the MD5 hex of its text alone."""
    return chunks.withColumn("chunk_id", F.md5(F.encode(F.col("chunked_text"), "UTF-8")))


def empty_documents(staged: DataFrame, key_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Documents that chunked with SUCCESS but gave no chunk."""
    return staged.where(
        F.col("chunker_status").eqNullSafe(F.lit(SUCCESS)) & (F.size("chunked_text") == 0)
    ).select(*key_cols)
