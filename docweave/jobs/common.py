"""Shared pieces of the jobs: reading input tables, the library ingest and index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.chunking import spread
from docweave.operators.embedding import DEFAULT_EMBEDDER
from docweave.operators.index import build_index
from docweave.plans.ingest import ChunkSettings, ingest
from docweave.session import new_work_dir
from docweave.sources.files import listing_files

# Paths in a landing listing start with this root.
LANDING_ROOT = "file:/lake/landing/"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table `name` of a data folder holding one Parquet file per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_path():
    """Path of a row of the documents table: '<source>/<doc_id>.txt' (null source as empty)."""
    return F.concat(F.coalesce(F.col("source"), F.lit("")), F.lit("/"), F.col("doc_id").cast("string"), F.lit(".txt"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as parsed text: doc_id, path, text."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", document_path().alias("path"), "text")
    return spread(docs, "doc_id")


def library_ingest(
    spark: SparkSession, data_dir: str, work: str, listing: DataFrame | None = None, settings=ChunkSettings()
) -> str:
    """Ingest the landing listing (or a given current-state listing); returns the stage location."""
    listing = listing if listing is not None else read_input(spark, data_dir, "doc_files")
    location = f"{work}/stages"
    ingest(spark, listing_files(listing, LANDING_ROOT), location, settings, root=LANDING_ROOT)
    return location


def stored_index(chunks: DataFrame, purpose: str = "index") -> DataFrame:
    """Build the index of a chunk table in a fresh work folder and read it back."""
    spark = chunks.sparkSession
    return build_index(chunks, DEFAULT_EMBEDDER, f"{new_work_dir(spark, purpose)}/index")


def library_index(spark: SparkSession, data_dir: str, work: str | None = None) -> tuple[DataFrame, str]:
    """The index of the landing listing's chunk table, built in a work folder."""
    work = work or new_work_dir(spark, "library")
    stages = library_ingest(spark, data_dir, work)
    chunks = spark.read.parquet(f"{stages}/chunks")
    return build_index(chunks, DEFAULT_EMBEDDER, f"{work}/index"), work
