"""Small helpers that the operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docweave.session import new_work_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of a folder that holds one Parquet table per name."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to a fresh table in shared storage and read it back.

    The table cuts the lineage: later steps reread it, also after executors were lost.
    """
    spark = frame.sparkSession
    location = f"{new_work_dir(spark, purpose)}/table"
    frame.write.option("compression", "zstd").parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def row_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """About `size` rows, picked by a hash of all columns, so that copies of a text are picked one by one by their ids."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1_000_000)) < int(share * 1_000_000))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, rows: int = 500
) -> DataFrame:
    """Apply `function` to slices of at most `rows` rows, so that long texts never pile up in a worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return frame.mapInArrow(run, schema)
