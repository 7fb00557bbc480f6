"""The model embedder: whole texts in batches of bounded size."""

from __future__ import annotations

import numpy as np

from docweave.operators import embedding
from docweave.operators.embedding import OnnxEmbedder


class _Encoding:
    def __init__(self, text: str) -> None:
        self.ids = [len(word) for word in text.split()]


class _Parts:
    """Stands for both tokenizer and model; notes how much it is given at once."""

    def __init__(self) -> None:
        self.chars, self.tokens = [], []

    def encode_batch(self, texts):
        self.chars.append(sum(map(len, texts)))
        return [_Encoding(text) for text in texts]

    def run(self, _, inputs):
        ids, mask = inputs["input_ids"], inputs["attention_mask"]
        self.tokens.append(ids.size)
        return [np.stack([ids.sum(1) / mask.sum(1), mask.sum(1)], axis=1)]


def test_many_texts_are_embedded_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(embedding, "_ENCODED_CHARS", 100)
    monkeypatch.setattr(embedding, "_BATCH_TOKENS", 12)
    parts = _Parts()
    embedder = OnnxEmbedder(b"", "", dim=2)
    embedder._loaded = parts, parts
    texts = [None if i % 7 == 3 else " ".join("word" + "s" * (i % 3) for _ in range(i % 9)) for i in range(60)]
    got = embedder.embed(texts)
    expected = [(4 + i % 3, i % 9) if text else (0, 0) for i, text in enumerate(texts)]
    assert np.allclose(got, expected)
    assert max(parts.chars) <= 100 and max(parts.tokens) <= 12
