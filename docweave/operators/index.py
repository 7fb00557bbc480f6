"""The retrieval index as an ordinary table, and its maintenance.

An index entry is one distinct chunk id: `chunk_id, chunked_text, sources
array<struct<path, chunk_index>>` (sorted), `embedding array<float>` and
`embedder_id`. Index versions are written as new folders and published only
once complete (`sources.buckets`), because Parquet tables cannot be updated in
place.

A sync applies chunk-level inserts and deletes: a delete removes one source,
an entry goes with its last source, an insert adds a source or a new entry.
Only entries whose chunk id appears in the changes are regrouped; only chunk
ids never indexed before are embedded. After any series of changes the index
equals a fresh build from the latest chunks, and replaying changes is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.embedding import embed_text
from docweave.sources.tables import append_missing, table_exists

INDEX_COLUMNS = ["chunk_id", "chunked_text", "sources", "embedding", "embedder_id"]
CHANGE_IDENTITY = ["path", "chunk_index", "chunk_id"]


def _sources_struct():
    return F.struct(F.col("path").alias("path"), F.col("chunk_index").cast("int").alias("chunk_index"))


def unique_chunks(chunks: DataFrame) -> DataFrame:
    """One row per chunk id with its text and every (path, chunk_index) holding it.

    The aggregation is partial before the shuffle, so a chunk shared by many
    byte-identical files is combined map-side first.
    """
    return (
        chunks.groupBy("chunk_id")
        .agg(
            F.min("chunked_text").alias("chunked_text"),
            F.sort_array(F.collect_set(_sources_struct())).alias("sources"),
        )
        .withColumn("n_sources", F.size("sources").cast("int"))
    )


def embed_entries(entries: DataFrame, embedder) -> DataFrame:
    """Add the embedding of each entry's text and the id of its embedder."""
    return embed_text(entries, "chunked_text", embedder).withColumn("embedder_id", F.lit(embedder.id))


def index_entries(chunks: DataFrame, embedder) -> DataFrame:
    """Index rows for a chunk table, embedding each distinct text once."""
    entries = unique_chunks(chunks).drop("n_sources")
    entries = entries.repartition(chunks.sparkSession.sparkContext.defaultParallelism * 2, "chunk_id")
    return embed_entries(entries, embedder).select(*INDEX_COLUMNS)


def build_index(chunks: DataFrame, embedder, location: str) -> DataFrame:
    """Build the index at `location` from a chunk table, unless one is already there."""
    spark = chunks.sparkSession
    if not table_exists(spark, location):
        append_missing(index_entries(chunks, embedder), location, "chunk_id")
    return spark.read.parquet(location)


def check_embedder(index: DataFrame, embedder) -> None:
    """Fail when the index holds vectors of another embedder."""
    found = [r[0] for r in index.select("embedder_id").distinct().limit(2).collect()]
    if any(f != embedder.id for f in found):
        raise ValueError(f"index made by embedder {found}, not {embedder.id!r}")


def changed_paths(old: DataFrame, new: DataFrame) -> DataFrame:
    """Paths whose chunks differ between two chunk tables, told from one digest per file."""

    def digests(chunks: DataFrame, name: str) -> DataFrame:
        place = F.concat_ws(":", F.col("chunk_index").cast("string"), "chunk_id")
        return chunks.groupBy("path").agg(F.md5(F.concat_ws(",", F.sort_array(F.collect_set(place)))).alias(name))

    both = digests(old, "_old").join(digests(new, "_new"), "path", "full_outer")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("path")


def chunk_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Row-level inserts and deletes that turn chunk table `old` into `new`.

    A chunk row is identified by (path, chunk_index, chunk_id). Only rows of
    files whose digests differ, and so only their texts, are joined on it.
    """
    changed = changed_paths(old, new)
    o = old.join(changed, "path", "left_semi").select(*CHANGE_IDENTITY, F.col("chunked_text").alias("_old_text")).distinct()
    n = new.join(changed, "path", "left_semi").select(*CHANGE_IDENTITY, F.col("chunked_text").alias("_new_text")).distinct()
    j = o.join(n, CHANGE_IDENTITY, "full_outer")
    return j.where(F.col("_old_text").isNull() | F.col("_new_text").isNull()).select(
        F.when(F.col("_old_text").isNull(), F.lit("insert")).otherwise(F.lit("delete")).alias("change_type"),
        "path",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        "chunk_id",
        F.coalesce("_new_text", "_old_text").alias("chunked_text"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per chunk identity, the last change of a batch (by `seq` when present)."""
    if "seq" not in changes.columns:
        return changes.dropDuplicates(["change_type", *CHANGE_IDENTITY])
    w = Window.partitionBy(*CHANGE_IDENTITY).orderBy(F.col("seq").desc(), F.col("change_type").asc())
    return changes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "seq")


def effective_changes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that `index` does not show yet: inserts of absent sources and deletes of present ones."""
    source = F.explode("sources").alias("s")
    held = index.select("chunk_id", source).select("chunk_id", "s.path", "s.chunk_index", F.lit(True).alias("_held"))
    found = latest_changes(changes).join(held, CHANGE_IDENTITY, "left")
    return found.where((F.col("change_type") == "insert") != F.coalesce("_held", F.lit(False))).drop("_held")


def sync_index(index: DataFrame, changes: DataFrame, embedder) -> DataFrame:
    """The index after applying chunk changes; embeds only chunk ids not yet indexed.

    `changes` has change_type ('insert' or 'delete'), path, chunk_index,
    chunk_id and chunked_text, and optionally `seq` to order several changes of
    one chunk row within a batch (the last wins).
    """
    check_embedder(index, embedder)
    ch = latest_changes(changes)
    touched = ch.select("chunk_id").distinct()
    # Entries no change touches pass through unchanged.
    untouched = index.join(touched, "chunk_id", "left_anti")
    affected = index.join(touched, "chunk_id", "left_semi")
    old_sources = affected.select(
        "chunk_id", "chunked_text", F.explode("sources").alias("s")
    ).select("chunk_id", "chunked_text", F.col("s.path").alias("path"), F.col("s.chunk_index").alias("chunk_index"))
    deletes = ch.where(F.col("change_type") == "delete").select(*CHANGE_IDENTITY)
    inserts = ch.where(F.col("change_type") == "insert").select(*CHANGE_IDENTITY, "chunked_text")
    kept = old_sources.join(deletes, CHANGE_IDENTITY, "left_anti")
    rows = kept.unionByName(inserts.select("chunk_id", "chunked_text", "path", "chunk_index"))
    regrouped = unique_chunks(rows).drop("n_sources")
    known = affected.select("chunk_id", "embedding", "embedder_id")
    reused = regrouped.join(known, "chunk_id", "inner")
    fresh = embed_text(regrouped.join(known, "chunk_id", "left_anti"), "chunked_text", embedder).withColumn(
        "embedder_id", F.lit(embedder.id)
    )
    return (
        untouched.select(*INDEX_COLUMNS)
        .unionByName(reused.select(*INDEX_COLUMNS))
        .unionByName(fresh.select(*INDEX_COLUMNS))
    )


def index_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Chunk ids where a stored index differs from a fresh build.

    issue: 'missing' (only fresh), 'extra' (only stored) or 'sources' (both,
    with other sources); n_stored and n_fresh count sources, 0 when absent.
    """
    s = stored.select("chunk_id", F.col("sources").alias("_s"))
    f = fresh.select("chunk_id", F.col("sources").alias("_f"))
    j = s.join(f, "chunk_id", "full_outer")
    issue = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_f").isNull(), F.lit("extra"))
        .when(F.col("_s") != F.col("_f"), F.lit("sources"))
    )
    return j.select(
        "chunk_id",
        issue.alias("issue"),
        F.coalesce(F.size("_s"), F.lit(0)).cast("int").alias("n_stored"),
        F.coalesce(F.size("_f"), F.lit(0)).cast("int").alias("n_fresh"),
    ).where(F.col("issue").isNotNull())
