"""Deal documents to shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's rows is its place in the whole order, so sources
interleave in proportion to their size wherever the order is cut. Cutting it
into equally long pieces gives shards with equal mixtures.

No source and no order is ever sorted in one task. Ranks count within ranges of
the hash, and places within ranges of the fraction; running totals over the
ranges, a small table, give the ranks and places in the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import saved

SEED = 13
# Rows that one range is meant to hold.
RANGE_ROWS = 50_000


def ranked(rows: DataFrame, group: list[str], part: str, order: list[str | Column]) -> DataFrame:
    """Add `rank`, from 1, within `group`. The order must go by `part` first; only rows of one part are sorted together."""
    sizes = saved(rows.groupBy(*group, part).count(), "range-sizes")
    # With no group this window has one row per range, not per document.
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    return rows.join(sizes, [*group, part]).withColumn("rank", F.col("before") + within).drop("before")


def interleaved_shards(
    rows: DataFrame, shards: int, stratum: str = "source", seed: int = SEED, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """The rows with their `shard`, from 0, and their `slot` in it, from 0 without gaps.

    Shard sizes differ by one row at most, and each holds every value of
    `stratum` in proportion. Missing values form a stratum of their own. Rows
    are shuffled by a hash of all their columns, so map columns are not
    supported; repeated rows are dealt one by one. Own columns named `shard` or
    `slot` are replaced. With fewer rows than shards, some shards stay empty.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    # The number of ranges follows the data, as a power of two.
    bits = max(total // range_rows, 1).bit_length()
    hashes = [F.xxhash64(F.lit(seed + k), *columns) for k in (0, 1)]
    packed = rows.select(
        F.struct(*columns).alias("row"),
        F.struct(F.col(stratum).alias("value")).alias("stratum"),
        F.shiftrightunsigned(hashes[0], 1).alias("first"),
        hashes[1].alias("second"),
    )
    packed = packed.withColumn("range", F.shiftright("first", 63 - bits))
    sizes = saved(packed.groupBy("stratum").agg(F.count("*").alias("rows")), "stratum-sizes")
    shuffled = ranked(packed, ["stratum"], "range", ["first", "second"]).join(sizes, "stratum")
    fraction = ((F.col("rank") - 0.5) / F.col("rows")).alias("fraction")
    # Saved, so that the ranges of fractions are counted and sorted on the same ranks.
    placed = saved(shuffled.select("row", "first", "second", fraction), "fractions")
    placed = placed.withColumn("range", F.floor(F.col("fraction") * (1 << bits)))
    placed = ranked(placed, [], "range", ["fraction", "first", "second"])
    # Shard k begins at place k * total / shards, rounded up.
    shard = F.expr(f"(rank - 1) * {shards} div {max(total, 1)}").alias("shard")
    slot = F.expr(f"rank - 1 - (shard * {total} + {shards - 1}) div {shards}").alias("slot")
    return placed.select("row", "rank", shard).select("row.*", F.col("shard").cast("int"), slot)


def write_shards(placed: DataFrame, location: str) -> None:
    """Write each shard to its own folder `shard=<number>` below `location`, as files that each hold a stretch of its slots in order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(location)


def shard_report(docs: DataFrame, shards: int) -> DataFrame:
    """Size, checksum, shard and slot of every document; the number of rows is what shards have in common."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 16).cast("long").alias("size")
    facts = docs.select("doc_id", "source", size, F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = interleaved_shards(facts, shards)
    rest = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return placed.select("doc_id", "size", "text_crc32", *rest)
