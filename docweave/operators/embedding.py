"""Text embedding: a column of text to a column of `array<float>` vectors.

The embedder is a plug-in with an `id` (stored next to every vector, so an
index is never searched or updated with a different embedder), a dimension and
a batch method `embed(texts) -> ndarray` of shape (len(texts), dim). It runs
in an Arrow-batched pandas stage.

`HashingEmbedder` is the deterministic offline embedder: signed feature
hashing (Weinberger et al., ICML 2009) over distinct words. It is lexical,
not semantic, and stores integer sums, so dot products are exact.
`OnnxEmbedder` wraps a user-supplied ONNX sentence-embedding model.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from docweave.functions.text import WORD_SEPARATORS
from docweave.session import ship_package

_WORD_RE = re.compile(f"[^{re.escape(WORD_SEPARATORS)}]+")
# Words whose code a Python worker remembers, about 30 MB.
_CACHED_WORDS = 200_000
# Characters tokenized at once: an encoded text takes over a hundred times its own size.
_ENCODED_CHARS = 500_000
# Tokens, padding included, that a model sees at once; a longer part goes alone.
_BATCH_TOKENS = 32_768


class HashingEmbedder:
    """Signed hashing of distinct words into `dim` buckets.

    For each distinct word, h = MD5 hex of its UTF-8 bytes; the bucket is the
    first 8 hex digits, read as an unsigned number, modulo `dim`; the sign is
    +1 when the ninth hex digit is 0-7, else -1. A bucket holds the sum of the
    signs of its words. Null or word-free text gives the zero vector.
    """

    def __init__(self, dim: int = 256) -> None:
        self.dim = dim
        self.id = f"signed-md5-hashing-{dim}"
        self._cache: dict[str, int] = {}

    def _code(self, word: str) -> int:
        code = self._cache.get(word)
        if code is None:
            h = hashlib.md5(word.encode("utf-8")).hexdigest()
            bucket = int(h[:8], 16) % self.dim
            code = bucket if h[8] in "01234567" else -1 - bucket
            if len(self._cache) >= _CACHED_WORDS:
                self._cache.clear()
            self._cache[word] = code
        return code

    def embed(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if not text:
                continue
            codes = np.fromiter((self._code(w) for w in set(_WORD_RE.findall(text))), dtype=np.int64)
            if codes.size == 0:
                continue
            pos = codes[codes >= 0]
            neg = -1 - codes[codes < 0]
            out[row] = np.bincount(pos, minlength=self.dim) - np.bincount(neg, minlength=self.dim)
        return out

    def __getstate__(self):
        return {"dim": self.dim, "id": self.id}

    def __setstate__(self, state):
        self.dim = state["dim"]
        self.id = state["id"]
        self._cache = {}


class OnnxEmbedder:
    """Sentence embeddings from an ONNX model file, with a `tokenizers` tokenizer.

    The model takes `input_ids` and `attention_mask` and returns one vector per
    text, or one per token, which are averaged. Whole texts are embedded: with
    `max_length`, the model's limit, longer ones go in parts of that many
    tokens, and the parts' vectors are averaged by their token counts. The
    model is loaded once per task. Texts are tokenized and embedded a few at a
    time, so memory follows the longest text, not their number.
    """

    def __init__(self, model: bytes, tokenizer: str, dim: int, max_length: int | None = None, batch_size: int = 32):
        import hashlib

        self.model, self.tokenizer = model, tokenizer
        self.dim, self.max_length, self.batch_size = dim, max_length, batch_size
        self.id = f"onnx:{hashlib.sha256(model + tokenizer.encode()).hexdigest()[:16]}:{dim}"
        self._loaded = None

    @classmethod
    def from_files(cls, model_path: str, tokenizer_path: str, dim: int, **options) -> OnnxEmbedder:
        """Read both files where the job starts; tasks get their content and need no copies."""
        from pathlib import Path

        return cls(Path(model_path).read_bytes(), Path(tokenizer_path).read_text(encoding="utf-8"), dim, **options)

    def _load(self):
        if self._loaded is None:
            import onnxruntime as ort
            from tokenizers import Tokenizer

            options = ort.SessionOptions()
            options.intra_op_num_threads = 1
            # The arena would keep the memory of the largest batch of every shape.
            options.enable_cpu_mem_arena = False
            session = ort.InferenceSession(self.model, options, providers=["CPUExecutionProvider"])
            tokenizer = Tokenizer.from_str(self.tokenizer)
            # Files often store a length limit, which would cut the texts.
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._loaded = session, tokenizer
        return self._loaded

    def embed(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        rows, chars = [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if rows and chars + len(text) > _ENCODED_CHARS:
                out[rows] = self._vectors([texts[r] for r in rows])
                rows, chars = [], 0
            rows.append(i)
            chars += len(text)
        if rows:
            out[rows] = self._vectors([texts[r] for r in rows])
        return out

    def _batches(self, parts: list[tuple[int, list[int]]]) -> Iterator[list[tuple[int, list[int]]]]:
        """Parts of like length share a batch, so that little of it is padding."""
        batch: list[tuple[int, list[int]]] = []
        for part in sorted(parts, key=lambda part: len(part[1])):
            if batch and (len(batch) == self.batch_size or (len(batch) + 1) * len(part[1]) > _BATCH_TOKENS):
                yield batch
                batch = []
            batch.append(part)
        if batch:
            yield batch

    def _vectors(self, texts: list[str]) -> np.ndarray:
        session, tok = self._load()
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        parts = []
        for i, encoding in enumerate(tok.encode_batch(texts)):
            tokens = encoding.ids
            step = self.max_length or max(len(tokens), 1)
            parts += [(i, tokens[k : k + step]) for k in range(0, len(tokens), step)]
        total = np.zeros(len(texts))
        for batch in self._batches(parts):
            ids = np.zeros((len(batch), len(batch[-1][1])), dtype=np.int64)
            mask = np.zeros_like(ids)
            for row, (_, part) in enumerate(batch):
                ids[row, : len(part)] = part
                mask[row, : len(part)] = 1
            vectors = session.run(None, {"input_ids": ids, "attention_mask": mask})[0]
            if vectors.ndim == 3:
                vectors = (vectors * mask[..., None]).sum(1) / np.maximum(mask.sum(1, keepdims=True), 1)
            for (i, part), vector in zip(batch, vectors):
                out[i] += vector[: self.dim] * len(part)
                total[i] += len(part)
        return out / np.maximum(total, 1)[:, None].astype(np.float32)

    def __getstate__(self):
        return {**self.__dict__, "_loaded": None}


def embedding_column(text: Column, embedder) -> Column:
    """Column of `array<float>` vectors of `text`, computed in Arrow batches."""
    ship_package()

    @F.pandas_udf(ArrayType(FloatType()))
    def embed(texts: pd.Series) -> pd.Series:
        vectors = embedder.embed([t if isinstance(t, str) else None for t in texts])
        return pd.Series(list(vectors))

    return embed(text)


def embed_text(df: DataFrame, column: str, embedder, out: str = "embedding") -> DataFrame:
    """Add the embedding of `column` as `out`."""
    return df.withColumn(out, embedding_column(F.col(column), embedder))


DEFAULT_EMBEDDER = HashingEmbedder(256)
