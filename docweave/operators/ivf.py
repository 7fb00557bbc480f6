"""Indexed (cell-probing) similarity search, after the inverted file of Jégou et al.

Index entries are grouped into cells around centres. A query is embedded,
its `n_probe` nearest centres are found, and it is scored exactly only
against the entries of those cells, by the blocked top-k join with the cell
as a group key. A cell that holds a large share of the entries is split into
several item blocks, so a crowded cell never lands in one task. Probing every
cell gives exactly the exhaustive search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.operators.cells import assign_cells, centre_matrix, normalized, probe_cells_column, sampled_cells
from docweave.operators.retrieval import attach_chunks, embed_questions, text_key
from docweave.operators.search import topk_join
from docweave.session import new_work_dir
from docweave.sources.tables import overwrite_table

# Entries that the cells of an index are learned from, about.
TRAINING_ROWS = 20_000


def cell_index(index: DataFrame, cells: DataFrame, location: str | None = None, normalize: bool = True) -> DataFrame:
    """The index with a `cell` column; written partitioned by cell when a location is given."""
    assigned = assign_cells(index.select("chunk_id", "embedding"), cells, "chunk_id", normalize=normalize)
    out = index.join(assigned.select("chunk_id", "cell"), "chunk_id")
    if location is None:
        return out
    out.write.mode("overwrite").partitionBy("cell").parquet(location)
    return index.sparkSession.read.parquet(location)


def _probe_topk(queries, items, cells, k, n_probe, *, query_id, item_id, normalize, exclude_self=False):
    centres = centre_matrix(cells)
    # Only vectors as long as the centres can be placed in a cell.
    queries = queries.where(F.col("embedding").isNotNull() & (F.size("embedding") == int(centres.shape[1])))
    probes = queries.select(
        query_id, "embedding", F.explode(probe_cells_column("embedding", centres, n_probe, normalize)).alias("cell")
    )
    # Saved, so that the queries are embedded once for the cells, the block sizes and the scores.
    saved = f"{new_work_dir(queries.sparkSession, 'probes')}/probes"
    overwrite_table(probes, saved)
    probes = queries.sparkSession.read.parquet(saved)
    # At most one row per cell, so the probed set is known on the driver; a
    # literal filter on the partition column reads only the probed cells.
    probed = sorted(int(r[0]) for r in probes.select("cell").distinct().collect())
    candidates = items.where(F.col("cell").isin(probed))
    hits = topk_join(
        probes, candidates, k, query_id=query_id, item_id=item_id, group_cols=["cell"], exclude_self=exclude_self
    )
    return hits, probed


def probe_topk(
    queries: DataFrame,
    items: DataFrame,
    cells: DataFrame,
    k: int,
    n_probe: int,
    *,
    query_id: str,
    item_id: str,
    normalize: bool,
    exclude_self: bool = False,
) -> DataFrame:
    """Top k per query among the items of its n_probe nearest cells.

    `queries` has query_id and embedding; `items` has item_id, embedding and cell.
    """
    hits, _ = _probe_topk(
        queries, items, cells, k, n_probe, query_id=query_id, item_id=item_id, normalize=normalize,
        exclude_self=exclude_self,
    )
    return hits


def indexed_knn_join(
    questions: DataFrame,
    index: DataFrame,
    embedder,
    cells: DataFrame,
    k: int = 4,
    n_probe: int = 4,
    id_col: str = "question_id",
    text_col: str = "question",
    normalize: bool = True,
) -> DataFrame:
    """Approximate top k entries per question through the cells of `index` (which has `cell`)."""
    qv = embed_questions(questions, embedder, text_col).withColumnRenamed("_tkey", "_q")
    by_text, probed = _probe_topk(
        qv.select("_q", "embedding"), index.select("chunk_id", "embedding", "cell"), cells, k, n_probe,
        query_id="_q", item_id="chunk_id", normalize=normalize,
    )
    keyed = questions.select(F.col(id_col), text_key(F.col(text_col)).alias("_q")).where(F.col("_q").isNotNull())
    hits = keyed.join(by_text, "_q").drop("_q")
    return attach_chunks(hits, index.where(F.col("cell").isin(probed))).select(
        id_col, "rank", "chunk_id", "score", "chunked_text", "sources"
    )


def train_index_cells(index: DataFrame, n_cells: int = 16, max_rounds: int = 20, sample_rows: int = TRAINING_ROWS) -> DataFrame:
    """k-means cells over the unit-length embeddings of about `sample_rows` index entries.

    A hash of the chunk id picks the entries, so the cells are the same on every
    run. Every entry is then assigned to a cell, also those outside the sample.
    """
    share = min(1.0, sample_rows / max(index.count(), 1))
    picked = index.where(F.pmod(F.xxhash64("chunk_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = picked.where(F.size("embedding") > 0).select("chunk_id", "embedding").toArrow().sort_by("chunk_id")
    rows = []
    if sample.num_rows:
        flat = sample["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        centres, sizes = sampled_cells(normalized(flat.reshape(sample.num_rows, -1)), n_cells, max_rounds)
        rows = [(cell, centre, int(size)) for cell, (centre, size) in enumerate(zip(centres.tolist(), sizes, strict=True))]
    return index.sparkSession.createDataFrame(rows, "cell int, centroid array<double>, size bigint")


def recall(exact: DataFrame, approx: DataFrame, id_col: str, item_col: str) -> DataFrame:
    """Per query with exact hits: exact_hits, found (also returned approximately), recall."""
    e = exact.select(id_col, item_col).withColumn("_e", F.lit(1))
    a = approx.select(id_col, item_col).withColumn("_a", F.lit(1))
    j = e.join(a, [id_col, item_col], "left")
    return j.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("int").alias("exact_hits"),
        F.count("_a").cast("int").alias("found"),
    ).withColumn("recall", F.col("found") / F.col("exact_hits"))
