"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has one bit per bit position of the shingles' hashes: 1 if it is
set in over half of them. Documents link when their fingerprints differ in few
bits, and linked documents form groups.

To find all links without comparing all pairs, the 64 bits are cut into more
blocks than bits may differ. Two fingerprints within the radius agree on some
choice of whole blocks, so each fingerprint is filed under every such choice.
Within a file, fingerprints are compared bit-sliced: the k-th bits of all of
them stand side by side in one bit plane, a bitwise operation updates 64
distances at once in carry-save counters, and a block of comparisons is
abandoned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.blocks import comparison_units, sorted_runs
from docweave.llm.common import map_batches, saved, text_bytes
from docweave.llm.components import connected_components, join_labels

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64
# Fingerprints that one task compares with each other.
UNIT_ROWS = 16_384


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, words in ASCII lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends.tolist()[shingle_words - 1 :] or ends.tolist()[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)), ">u8", len(ends))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fingerprint` (a long with the same 64 bits) of every row; null texts count as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in text_bytes(batch["text"])), np.uint64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(columns, run, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of every fingerprint, 64 fingerprints to a word; spare places are zero."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query number, fingerprint number) at most `radius` bits apart; may name spare places.

    The counters start so far from their end that the distance after `radius`
    makes them overflow, which marks a comparison as lost.
    """
    levels = radius.bit_length()
    begin = (1 << levels) - 1 - radius
    shape = (len(queries), planes.shape[1])
    every = np.uint64(2**64 - 1)
    counters = [np.full(shape, every if begin >> k & 1 else 0, np.uint64) for k in range(levels)]
    lost = np.zeros(shape, np.uint64)
    flips = np.where(queries[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1), every, np.uint64(0))
    for k in range(0, BITS, 2):
        one, two = planes[k] ^ flips[:, k, None], planes[k + 1] ^ flips[:, k + 1, None]
        if levels:
            # Two planes and the lowest counter make one sum bit and one carry.
            half = counters[0] ^ one
            carry = (counters[0] & one) | (half & two)
            counters[0] = half ^ two
            for level in range(1, levels):
                counters[level], carry = counters[level] ^ carry, counters[level] & carry
            lost |= carry
        else:
            lost |= one | two
        if k % 8 == 6 and (lost == every).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    query, word = np.nonzero(lost != every)
    near = np.unpackbits((~lost[query, word]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, place = np.nonzero(near)
    return query[pair], 64 * word[pair] + place


def local_groups(prints: np.ndarray, radius: int, step: int = 128) -> np.ndarray:
    """For each fingerprint the smallest index in its group of linked fingerprints, comparing all of them."""
    labels, planes = np.arange(len(prints)), bit_planes(prints)
    for start in range(0, len(prints), step):
        # Earlier fingerprints have met all later ones.
        first = start // 64
        a, b = within_radius(prints[start : start + step], planes[:, first:], radius)
        a, b = a + start, b + 64 * first
        keep = (b > a) & (b < len(prints))
        labels = join_labels(labels, a[keep], b[keep])
    return labels


def block_masks(n: int, radius: int, crowd: int = 4096) -> list[int]:
    """Bit masks, one per choice of blocks on which two fingerprints within the radius may agree.

    There are as many blocks as it takes for `n` evenly spread fingerprints to
    leave at most `crowd` under one value of a mask. Every choice is exact.
    """
    for blocks in range(radius + 1, 2 * radius + 3):
        agree = blocks - radius
        if n <= crowd << (BITS * agree // blocks):
            break
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(single, agree)]


def near_duplicate_groups(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints link: `doc_id`, `fingerprint`, `component_id` for every row.

    `component_id` is the smallest `doc_id` that can be reached over links,
    the row's own included. Equal fingerprints are compared once. Rows that
    share a `doc_id` count as one document, which joins their groups; a row
    without one is in no group (null). An empty table gives an empty result.
    """
    distinct = fingerprints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = saved(distinct, "fingerprints")
    masks = block_masks(distinct.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    values = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    filed = distinct.select("node", "fingerprint", F.posexplode(values).alias("mask", "value"))
    unit = ["mask", "value", "part_a", "part_b"]
    units = comparison_units(filed, ["mask", "value"], "fingerprint", UNIT_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small files are compared together, which costs less than one by one and finds no wrong link.
        for table in sorted_runs(batches, unit, least=1024):
            nodes = table["node"].to_numpy()
            labels = local_groups(table["fingerprint"].to_numpy().view(np.uint64), radius)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], ["node", "other"]
            )

    links = units.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compare, "node long, other long")
    shared = fingerprints.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    shared = shared.where("a != b").select("doc_id").join(fingerprints, "doc_id").join(distinct, "fingerprint")
    groups = connected_components(links.union(shared.select("doc_id", "node")))
    groups = distinct.join(groups, "node", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    found = fingerprints.join(groups, "fingerprint", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return found.select("doc_id", "fingerprint", own.alias("component_id"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint every document once and group near-duplicates; see `near_duplicate_groups`."""
    return near_duplicate_groups(saved(simhash_fingerprints(docs, shingle_words), "simhash"), radius)
