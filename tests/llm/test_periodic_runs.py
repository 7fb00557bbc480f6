"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from docweave.llm import periodic_runs


def all_runs(words: list, min_words: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, times * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str | None]:
    """Made-up texts: random words of small and large vocabularies with stretches repeated, and odd ones."""
    random = np.random.default_rng(3)
    made: list[str | None] = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "a\x0bb\x0cc\r" * 40, " x " * 30]
    for size in (40, 90, 300, 900):
        for vocabulary in (1, 2, 3, 500):
            words = random.integers(0, vocabulary, size).tolist()
            for _ in range(3):
                at, period = random.integers(0, size), random.integers(1, size // 4)
                words[at:at] = words[at : at + period] * random.integers(2, 6)
            made.append(" ".join(f"w{w}" for w in words))
    return made


@pytest.mark.parametrize("options", [{"tile_words": 64, "spread_bytes": 600}, {}])
def test_runs_match_a_search_of_every_period(spark, options):
    rows = [(k % 7 or None, text, "own", 5) for k, text in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs string, _key int").repartition(3)
    got = periodic_runs.collapse_runs(docs, **options).collect()
    want = []
    for doc_id, text, *_ in [*rows, rows[-1]]:
        words = (text or "").encode().split()
        runs = all_runs(words, 24, 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((doc_id, runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    order = lambda row: (row[0] or 0, row[2], row[1])
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in got), key=order) == sorted(want, key=order)
    assert sum(len(runs) for _, runs, _ in want) > 20


def test_report_of_runs(spark):
    text = "x " + "a b " * 12 + "c d e f " + "p q r " * 10 + "end"
    found = periodic_runs.collapse_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    report = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_report(found).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == (2, 1, 24, 2, 12000, digest("1,24,2\n29,30,3\n"), digest("x a b c d e f p q r end"))
    assert report[2] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.run_report(found.where("false")).count() == 0


def test_empty_table_has_no_runs(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_places_are_searched_word_by_word(monkeypatch):
    calls = []
    search = periodic_runs.z_function
    monkeypatch.setattr(periodic_runs, "z_function", lambda words: calls.append(1) or search(words))
    words = np.random.default_rng(1).integers(0, 1000, 50_000)
    assert not len(periodic_runs.shifted_matches(words, 8, 8)) and not calls
    words[20_000:20_090] = np.resize(words[20_000:20_010], 90)
    assert periodic_runs.shifted_matches(words, 8, 8).tolist() == [[10, 20_000, 20_080]] and len(calls) < 40
