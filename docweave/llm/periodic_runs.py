"""Find and collapse stretches of text that repeat themselves several times in a row.

A run is a stretch of consecutive words in which every word equals the one
`period` words before it, for at least `times` periods, and which no
neighbouring word extends. Loops of generated text, menus and filler look like
this; a document keeps the first period of each run.

Periods are searched octave by octave. Each document is cut into overlapping
tiles whose length grows with the octave, so that a run of any period is seen
in full or in fragments that touch. A tile is solved alone. The fragments of one
document and period are then shuffled together and joined to whole runs, so a
long document is spread over many tasks.

Within a tile, every run of periods above `low` matches itself shifted by one
period over at least two blocks of `low` words, so it covers one block that
begins at a multiple of the block length. Hashes of equally long windows name
the blocks that occur again one period later. From such a block, Z-functions
forwards and backwards tell exactly how far the match goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import map_batches, saved, text_bytes

MIN_WORDS = 24
TIMES = 3
# Words by which the tiles of low octaves advance; those of higher octaves are longer.
TILE_WORDS = 8192
# Texts from this length on have their tiles dealt over the tasks; the tiles of others are solved where they are cut.
SPREAD_BYTES = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"
_TILES = pa.schema([("key", pa.string()), ("low", pa.int64()), ("start", pa.int64()), ("words", pa.large_binary())])
_TILE_COLUMNS = "key string, low long, start long, words binary"
_FRAGMENTS = "key string, period long, start long, stop long"


def octave(low: int, base: int) -> tuple[int, int]:
    """The largest period and the block length of the octave of periods above `low`; the first goes from 1 to `base`."""
    return (2 * low, low) if low else (base, base)


def word_numbers(text: bytes) -> np.ndarray:
    """Every word as the place where it first occurs in the text."""
    return np.fromiter(map({}.setdefault, text.split(), count()), np.int32)


def cut(batches: Iterator[pa.RecordBatch], min_words: int, times: int, tile_words: int) -> Iterator[pa.RecordBatch]:
    """Overlapping tiles of every document for every octave in which it can have runs."""
    base = min_words // times
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            piece = batch.slice(first, 200)
            by_octave: dict[int, list[tuple[str, int, int, bytes]]] = {}
            for key, text in zip(piece["_key"].to_pylist(), text_bytes(piece["_text"]), strict=True):
                words, low = word_numbers(text), 0
                while len(words) >= max(min_words, times * (low + 1)):
                    high, block = octave(low, base)
                    step, overlap = max(tile_words, 8 * block), high + 2 * block
                    for start in range(0, max(len(words) - overlap, 1), step):
                        tile = words[start : start + step + overlap]
                        by_octave.setdefault(low, []).append((key, low, start, tile.tobytes()))
                    low = high
            for tiles in by_octave.values():
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*tiles), _TILES.types)], schema=_TILES)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    number = 0x9E3779B97F4A7C15
    factors = np.full((2, size), [[number], [pow(number, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of `size` words; equal windows have equal hashes."""
    mixed = words.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    powers, inverse = (p[: len(words)] for p in _powers(1 << max(len(words) - 1, 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers, dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * inverse[: len(words) - size + 1]


def z_function(words: list[int]) -> list[int]:
    """For every place, how many words from there on equal those at the beginning."""
    size, left, right = len(words), 0, 0
    found = [size] * size
    for at in range(1, size):
        same = min(right - at, found[at - left]) if at < right else 0
        while at + same < size and words[same] == words[at + same]:
            same += 1
        if at + same > right:
            left, right = at, at + same
        found[at] = same
    return found


def shifted_matches(words: np.ndarray, low: int, base: int) -> np.ndarray:
    """Rows of period, start, stop: maximal stretches whose words recur one period later, for one octave.

    Gives every stretch that covers a block beginning at a multiple of the block length.
    """
    high, block = octave(low, base)
    none = np.zeros((0, 3), np.int64)
    if len(words) < block + low + 1:
        return none
    hashes = window_hashes(words, block)
    later = sliding_window_view(np.concatenate([hashes, np.zeros(high, np.uint64)])[low + 1 :], high - low)
    blocks, steps = np.nonzero(hashes[::block, None] == later[: len(hashes) : block])
    found = []
    for number in np.unique(blocks).tolist():
        at = number * block
        before = words[max(at - block, 0) : at][::-1].tolist()
        around = words[max(at - block, 0) : at + high][::-1].tolist()
        forwards = z_function(words[at : at + high + 2 * block].tolist())
        backwards = z_function([*before, -1, *around])
        last = len(before) + 1 + min(high, len(words) - at)
        for period in (steps[np.searchsorted(blocks, number) : np.searchsorted(blocks, number, "right")] + low + 1).tolist():
            if period < len(forwards) and forwards[period] >= block:
                found.append((period, at - backwards[last - period], at + forwards[period]))
    return join_touching(np.array(found, np.int64)) if found else none


def join_touching(stretches: np.ndarray) -> np.ndarray:
    """Join stretches (period, start, stop) of equal period that overlap or touch."""
    stretches = stretches[np.lexsort((stretches[:, 1], stretches[:, 0]))]
    # Each period gets its own range of numbers, so that one running maximum serves all.
    shift = stretches[:, 0] * (stretches[:, 2].max() + 2)
    starts, stops = stretches[:, 1] + shift, np.maximum.accumulate(stretches[:, 2] + shift)
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]]))
    last = np.append(first[1:], len(stops)) - 1
    return np.column_stack([stretches[first, 0], stretches[first, 1], stops[last] - shift[last]])


def solve(batches: Iterator[pa.RecordBatch], base: int) -> Iterator[pa.RecordBatch]:
    """Stretches that match themselves one period later, of each tile by itself."""
    for batch in batches:
        lows = batch["low"].to_numpy()
        for low in np.unique(lows).tolist():
            tiles = batch.filter(pa.array(lows == low))
            words = [np.frombuffer(t, np.int32) for t in tiles["words"].to_pylist()]
            ends = np.cumsum([len(w) for w in words])
            # Tiles are solved side by side; a number per tile keeps their words apart.
            own = np.repeat(np.arange(len(words), dtype=np.int64) << 32, np.diff(ends, prepend=0))
            period, start, stop = shifted_matches(np.concatenate(words) + own, low, base).T
            tile = np.searchsorted(ends, start, "right")
            shift = tiles["start"].to_numpy()[tile] - np.concatenate([[0], ends])[tile]
            columns = [tiles["key"].take(pa.array(tile)), pa.array(period), pa.array(start + shift), pa.array(stop + shift)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "period", "start", "stop"])


def keyed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `_text` and a `_key` that only rows equal in id and text share."""
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.md5(F.concat_ws(" ", F.coalesce(doc_id.cast("string"), F.lit("none")), text))
    return docs.select(doc_id.alias("doc_id"), text.alias("_text"), key.alias("_key"))


def find_runs(
    keyed_docs: DataFrame,
    min_words: int = MIN_WORDS,
    times: int = TIMES,
    tile_words: int = TILE_WORDS,
    spread_bytes: int = SPREAD_BYTES,
) -> DataFrame:
    """`_key` and `runs` (start, length, period; sorted by start, then period) of every document that has any."""
    if times < 3 or min_words < times:
        raise ValueError("a run needs at least 3 periods and as many words")
    base = min_words // times
    long_text = F.octet_length("_text") >= spread_bytes
    texts = keyed_docs.select("_key", "_text")
    near = texts.where(~long_text).mapInArrow(lambda b: solve(cut(b, min_words, times, tile_words), base), _FRAGMENTS)
    far = texts.where(long_text).mapInArrow(lambda b: cut(b, min_words, times, tile_words), _TILE_COLUMNS)
    far = far.repartition("key", "low", "start").mapInArrow(lambda b: solve(b, base), _FRAGMENTS)

    before = Window.partitionBy("key", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    parts = near.union(far).withColumn("apart", (F.col("start") > F.coalesce(F.max("stop").over(before), F.lit(-1))).cast("int"))
    parts = parts.withColumn("run", F.sum("apart").over(upto))
    whole = parts.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") + F.col("period") - F.col("start")
    whole = whole.select("key", "period", "start", length.alias("length"))
    whole = whole.where(F.col("length") >= F.greatest(F.lit(min_words), times * F.col("period")))
    # The same stretch also repeats after two or more of its periods.
    smallest = whole.groupBy("key", "start", "length").agg(F.min("period").alias("period"))
    runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs = F.transform(runs, lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS)
    return smallest.groupBy(F.col("key").alias("_key")).agg(runs.alias("runs"))


def collapse_runs(docs: DataFrame, **options: int) -> DataFrame:
    """`doc_id`, `runs` and `collapsed`, the text without the repeats, of every row of `docs`.

    Words are separated by ASCII white space and joined by one space in
    `collapsed`. A word goes if a run contains it after the run's first period.
    A null or empty text has no runs and collapses to an empty one. Repeated
    rows each get their result. Other columns are not read. An empty table
    gives an empty one. `options` are those of `find_runs`.
    """
    texts = keyed(docs)
    runs = saved(find_runs(texts, **options), "runs")

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        left = []
        for text, found in zip(text_bytes(batch["_text"]), batch["runs"].to_pylist(), strict=True):
            words = text.split()
            if found:
                kept = np.ones(len(words), bool)
                for run in found:
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = compress(words, kept.tolist())
            left.append(b" ".join(words))
        columns = [batch["doc_id"], batch["runs"], pa.array(left, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    # Runs grow with the documents, so they are never sent to every task.
    found = texts.join(runs.hint("merge"), "_key", "left").select("doc_id", "_text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return map_batches(found, collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs and of the text left."""
    best = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed.select("doc_id", "runs", best.alias("best"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )
