"""Grouping of rows into units of bounded size for comparisons within a bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_units(members: DataFrame, bucket: list[str], item: str, size: int) -> DataFrame:
    """Give every row of a bucket the units in which it is compared, as columns `part`, `part_a` and `part_b`.

    A bucket of more than `size` rows is split into parts by a hash of `item`,
    and every two parts meet in one unit, so all pairs of the bucket meet and
    no unit holds much more than twice `size` rows. Rows of one part meet in all
    its units; the one with `part_a = part_b` is theirs alone. Smaller buckets are one unit.
    """
    crowded = members.groupBy(*bucket).count().where(F.col("count") > size)
    crowded = crowded.select(*bucket, F.ceil(F.col("count") / size).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    split = members.join(crowded, bucket, "left").withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    split = split.select(*members.columns, "part", other)
    return split.select(
        *members.columns, "part", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b")
    )


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 1) -> Iterator[pa.Table]:
    """Whole runs of rows with equal `keys` from sorted batches, several runs together until there are `least` rows."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows + batch.num_rows < least:
            waiting.append(batch)
            rows += batch.num_rows
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        starts = run_starts(table, keys)
        done = 0
        for start in starts[1:].tolist():
            if start - done >= least:
                yield table.slice(done, start - done)
                done = start
        waiting = table.slice(done).to_batches()
        rows = table.num_rows - done
    if rows:
        yield pa.Table.from_batches(waiting).combine_chunks()


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a run of equal keys begins."""
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)
