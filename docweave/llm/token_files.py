"""Token-id files: fixed-size blocks of ids, split into byte planes, each compressed by itself.

Documents are dealt to shards by ranges of their id, so that the shards in
order hold all ids in ascending document order. A shard is a binary file:

    block, block, ..., index, trailer

A block holds the four byte planes of up to `BLOCK_IDS` little-endian 32-bit
ids: all lowest bytes, then all second bytes, and so on, each plane as one
zstandard frame. High planes are nearly constant and shrink to a few bytes.
The index lists every block's offset and size in the file, so that a loader
can read any range of ids alone, and every document's id and token count. The
trailer gives the index's place. One line end follows each part; it belongs to
no part.

Spark's own file committer writes the shards: a task that is lost or tried
again leaves no partial file, on any file system that Spark can write to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions.frames import sliced
from docweave.llm.common import saved, text_bytes
from docweave.llm.encoding import WordEncoder, read_definition

BLOCK_IDS = 1 << 16
END_ID = 1
MAGIC = b"IDPLANE1"
# Layouts: id count and sizes of the four planes; shard, blocks, documents; index offset, size and mark.
HEAD = "<5I"
INDEX_HEAD = "<QQQ"
TRAILER = "<QQ8s"


def pack_block(ids: np.ndarray) -> bytes:
    """One block: the id count, the planes' sizes, then the compressed planes."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    packed = [zstandard.ZstdCompressor(level=1).compress(plane.tobytes()) for plane in planes]
    return struct.pack(HEAD, len(ids), *map(len, packed)) + b"".join(packed)


def unpack_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, *sizes = struct.unpack_from(HEAD, block)
    ids, at = np.empty((n, 4), np.uint8), struct.calcsize(HEAD)
    for k, size in enumerate(sizes):
        plane = zstandard.ZstdDecompressor().decompress(block[at : at + size], max_output_size=max(n, 1))
        ids[:, k] = np.frombuffer(plane, np.uint8)
        at += size
    return ids.view("<u4").reshape(-1)


def pack_index(shard: int, blocks: list[tuple[int, int]], docs: list[tuple[int | None, int]]) -> bytes:
    """Shard number, block offsets and sizes, and per document: id, whether it has one, token count."""
    body = np.array(blocks, "<i8").tobytes() + np.array([(d or 0, d is not None, n) for d, n in docs], "<i8").tobytes()
    return struct.pack(INDEX_HEAD, shard, len(blocks), len(docs)) + zstandard.ZstdCompressor().compress(body)


def unpack_index(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Shard number, the table of blocks and the table of documents of a shard file."""
    start, size, magic = struct.unpack(TRAILER, content[-struct.calcsize(TRAILER) - 1 : -1])
    if magic != MAGIC:
        raise ValueError("not a token-id shard")
    shard, n_blocks, n_docs = struct.unpack_from(INDEX_HEAD, content, start)
    body = zstandard.ZstdDecompressor().decompress(content[start + struct.calcsize(INDEX_HEAD) : start + size])
    table = np.frombuffer(body, "<i8")
    return shard, table[: 2 * n_blocks].reshape(-1, 2), table[2 * n_blocks :].reshape(n_docs, 3)


def write_token_files(docs: DataFrame, location: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode `doc_id`, `text` of every row into token-id shards below `location`.

    Each document's ids end with `end_id`. A null or empty text gives that id
    alone. Rows without a `doc_id` come first; rows that share one stay
    together, ordered by text. Other columns are not read. An empty table
    gives no shard.
    """
    definition = read_definition(tokenizer_path)
    end = struct.pack("<I", end_id)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(definition)
        blocks: list[tuple[int, int]] = []
        counts: list[tuple[int | None, int]] = []
        waiting, at = bytearray(), 0

        def part(data: bytes) -> pa.RecordBatch:
            nonlocal at
            at += len(data) + 1
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["part"])

        def block(size: int) -> pa.RecordBatch:
            data = pack_block(np.frombuffer(bytes(waiting[:size]), "<u4"))
            del waiting[:size]
            blocks.append((at, len(data)))
            return part(data)

        for batch in sliced(batches, "text"):
            found = encoder.text_ids(text_bytes(batch["text"]))
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), found, strict=True):
                ids = text_ids + end
                counts.append((doc_id, len(ids) // 4))
                waiting += ids
                while len(waiting) >= 4 * BLOCK_IDS:
                    yield block(4 * BLOCK_IDS)
        if counts:
            if waiting:
                yield block(len(waiting))
            index, start = pack_index(TaskContext.get().partitionId(), blocks, counts), at
            yield part(index)
            yield part(struct.pack(TRAILER, start, len(index), MAGIC))

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(shard, "part binary")
    # The text writer puts a string's bytes into the file as they are.
    parts.select(F.col("part").cast("string")).write.option("lineSep", "\n").text(location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Per document of the shards: shard, place in it, doc_id, offset in the shard, n_tokens and its ids' checksum."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                shard, blocks, docs = unpack_index(content)
                sums, block, rest = [], iter(blocks.tolist()), b""
                for n in docs[:, 2].tolist():
                    need, crc = 4 * n, 0
                    while need:
                        if not rest:
                            start, size = next(block)
                            rest = memoryview(unpack_block(content[start : start + size]).tobytes())
                        crc = zlib.crc32(rest[:need], crc)
                        need, rest = need - min(need, len(rest)), rest[need:]
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(docs), shard)),
                        pa.array(np.arange(len(docs))),
                        pa.array(docs[:, 0], mask=docs[:, 1] == 0),
                        pa.array(np.cumsum(docs[:, 2]) - docs[:, 2]),
                        pa.array(docs[:, 2]),
                        pa.array(sums, pa.int64()),
                    ],
                    ["shard", "place", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    schema = "shard long, place long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(location)
    return files.select("content").mapInArrow(documents, schema)


def token_file_documents(spark: SparkSession, location: str) -> DataFrame:
    """What the shards hold per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    docs = saved(read_token_files(spark, location), "token-documents")
    # One row per shard, so the running sum over shards is a small table.
    shards = docs.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return docs.join(starts, "shard").select("doc_id", start, "n_tokens", "ids_crc32")
