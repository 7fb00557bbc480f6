"""Ingest: raw files to saved raw, parsed and chunk stage tables.

Each stage is written once and later stages read the saved table, so every
file is parsed once and chunked once per run, however many reports follow.
Bad files are set aside in an errors table (path, stage, status) instead of
failing the run; a run with no matching file fails before anything is written.

Stage tables below `location`:

- `raw`: path, modificationTime, length, content
- `parse_stage`: the parser output of every file, with its status
- `parsed`: files that parsed (path, modificationTime, length, num_pages, parsed_content)
- `chunk_stage`: path, chunked_text (array), chunker_status
- `chunks`: path, chunk_index, chunked_text, chunk_id
- `errors`: path, stage, status
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.chunking import (
    DEFAULT_OVERLAP,
    DEFAULT_SIZE,
    CharLength,
    chunk_errors,
    chunk_ids,
    chunk_recursive,
    empty_documents,
    explode_chunks,
    spread,
)
from docweave.operators.parsing import TEXT, parse_documents, parse_errors, parsed_documents
from docweave.sources.files import require_files
from docweave.sources.tables import create_table, overwrite_table, read_table

STAGES = ("files", "parse_errors", "parsed", "chunk_errors", "chunks", "no_chunks")


@dataclass(frozen=True)
class ChunkSettings:
    size: int = DEFAULT_SIZE
    overlap: int = DEFAULT_OVERLAP
    length: object = None  # CharLength() when None

    def length_fn(self):
        return self.length or CharLength()


def stage_location(location: str, stage: str) -> str:
    return f"{location.rstrip('/')}/{stage}"


def parse_and_chunk(
    raw: DataFrame, location: str, settings: ChunkSettings, extractor=TEXT, names: dict[str, str] | None = None
) -> None:
    """Parse, chunk and set failures aside, each stage from the saved table before it."""

    def save(rows: DataFrame, stage: str) -> DataFrame:
        return _save_stage(rows, location, stage, names)

    staged = save(parse_documents(raw, extractor), "parse_stage")
    parsed = save(parsed_documents(staged), "parsed")
    chunked = chunk_recursive(
        parsed.select("path", "parsed_content"),
        size=settings.size,
        overlap=settings.overlap,
        length=settings.length_fn(),
        spread_key="path",
    )
    chunk_stage = save(chunked, "chunk_stage")
    save(chunk_ids(explode_chunks(chunk_stage)), "chunks")
    save(parse_errors(staged).unionByName(chunk_errors(chunk_stage)), "errors")


def _save_stage(rows: DataFrame, location: str, stage: str, names: dict[str, str] | None) -> DataFrame:
    name, place = (names or {}).get(stage), stage_location(location, stage)
    if name:
        create_table(rows.sparkSession, name, rows.schema, place)
    overwrite_table(rows, place, name)
    return read_table(rows.sparkSession, name or place)


def ingest(
    spark: SparkSession,
    raw: DataFrame,
    location: str,
    settings: ChunkSettings = ChunkSettings(),
    extractor=TEXT,
    root: str = "the scanned folder",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Run the ingest and return the saved chunk table.

    `raw` comes from `scan_files` or `listing_files`. Running again over the
    same files replaces every stage with the same rows. `names` gives stages
    (raw, parsed, chunks, ...) a catalog name; new rows and columns replace
    those of an earlier table of that name.
    """
    require_files(raw, root)
    # A listing stored as a few large row groups arrives in a few partitions;
    # spread it so that parsing and chunking use every core.
    saved = _save_stage(spread(raw, "path"), location, "raw", names)
    parse_and_chunk(saved, location, settings, extractor, names)
    return read_stage(spark, location, "chunks")


def trace_files(raw: DataFrame, parsed: DataFrame, chunks: DataFrame) -> DataFrame:
    """How far every scanned file came: path, num_pages (null if not parsed), n_chunks."""
    counts = chunks.groupBy("path").agg(F.count("*").alias("n_chunks"))
    found = raw.select("path").join(parsed.select("path", "num_pages"), "path", "left").join(counts, "path", "left")
    return found.select("path", "num_pages", F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"))


def read_stage(spark: SparkSession, location: str, stage: str) -> DataFrame:
    return spark.read.parquet(stage_location(location, stage))


def stage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows at each stage of a saved ingest: always the six stages, 0 when none."""

    def rd(stage: str) -> DataFrame:
        return read_stage(spark, location, stage)

    errors = rd("errors")
    per_stage = {
        "files": rd("raw"),
        "parse_errors": errors.where(F.col("stage") == "parse"),
        "parsed": rd("parsed"),
        "chunk_errors": errors.where(F.col("stage") == "chunk"),
        "chunks": rd("chunks"),
        "no_chunks": empty_documents(rd("chunk_stage")),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in per_stage.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("n").cast("bigint").alias("n"))


def empty_files(spark: SparkSession, location: str) -> DataFrame:
    """Parsed files that gave no chunk: path, num_pages, n_chars."""
    empty = empty_documents(read_stage(spark, location, "chunk_stage"))
    return read_stage(spark, location, "parsed").join(empty, "path", "left_semi").select(
        "path", "num_pages", F.char_length("parsed_content").cast("bigint").alias("n_chars")
    )
