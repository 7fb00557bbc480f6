"""Arrow batches cut to a bounded size."""

from __future__ import annotations

import pyarrow as pa

from docweave.functions import frames


def test_batches_are_cut_by_size_and_keep_every_row(monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 100)
    texts = ["x" * (i % 40) if i % 9 else None for i in range(200)] + ["y" * 1000, "", None]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(part, pa.string())}) for part in (texts, [], texts[:1])]
    got = [batch.column("text").to_pylist() for batch in frames.sliced(iter(batches), "text")]
    assert [text for part in got for text in part] == texts + texts[:1]
    assert all(sum(len(text or "") for text in part) <= 140 or len(set(part) - {"", None}) == 1 for part in got)
