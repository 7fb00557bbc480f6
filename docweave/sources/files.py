"""The raw stage: one row per document file, with its bytes.

Files come either from a recursive scan of a folder (`scan_files`) or from an
existing binary file listing such as a landing-zone inventory
(`listing_files`). Both apply the same file rule, so they give the same rows
for the same folder:

- the file name matches the glob, case-sensitively (`*.pdf` skips `C.PDF`);
- neither the name nor any folder on its path starts with `_` or `.`;
- the file holds at least one byte.

`path` is relative to the root, without a leading `/`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import file_name, glob_to_regex, hidden_path, relative_path
from docweave.session import qualify

RAW_COLUMNS = ["path", "modificationTime", "length", "content"]


def _apply_file_rule(df: DataFrame, root: str, glob: str) -> DataFrame:
    rel = relative_path(F.col("path"), root)
    return (
        df.withColumn("path", rel)
        .where(
            F.col("path").isNotNull()
            & file_name(F.col("path")).rlike(glob_to_regex(glob))
            & ~hidden_path(F.col("path"))
            & (F.col("length") > 0)
        )
        .select(*RAW_COLUMNS)
    )


def scan_files(spark: SparkSession, root: str, glob: str = "*.pdf") -> DataFrame:
    """Recursively read every matching file below `root` with its bytes.

    The glob is applied while listing, so files it rejects are never opened.
    An empty or missing root gives no rows; see `require_files` to fail instead.
    """
    qualified = qualify(spark, root)
    try:
        df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(qualified)
        )
    except Exception as exc:  # a missing root is an empty scan
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame(
                [], "path string, modificationTime timestamp, length bigint, content binary"
            )
        raise
    return _apply_file_rule(df, qualified, glob)


def listing_files(listing: DataFrame, root: str, glob: str = "*.pdf") -> DataFrame:
    """Apply the scan's file rule to a binary file listing with absolute paths.

    `listing` has the columns of a `binaryFile` read (path, modificationTime,
    length, content). Only the selected files keep their bytes in the plan.
    """
    return _apply_file_rule(listing.select(*RAW_COLUMNS), root, glob)


def file_manifest(raw: DataFrame) -> DataFrame:
    """The scanned files without their bytes, for review."""
    return raw.select("path", "modificationTime", "length")


def require_files(raw: DataFrame, root: str) -> DataFrame:
    """Return `raw` unchanged, or fail when it holds no file.

    The check reads a single row, so it costs one small job.
    """
    if raw.select("path").isEmpty():
        raise FileNotFoundError(f"no matching file was found below {root}")
    return raw
