"""Jobs over vector tables: k-means cells, exact and cell-probing nearest neighbours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.jobs.common import library_index, read_input
from docweave.jobs.documents import _benchmark_questions, document_index
from docweave.operators.cells import assign_cells, train_cells
from docweave.operators.embedding import DEFAULT_EMBEDDER
from docweave.operators.ivf import cell_index, indexed_knn_join, probe_topk, recall, train_index_cells
from docweave.operators.retrieval import embed_questions, knn_join
from docweave.operators.search import topk_join
from docweave.plans.answering import answer_and_store
from docweave.session import new_work_dir

CELLS = 16
EMBEDDING_PROBES = 12
INDEX_CELLS = 16
INDEX_PROBES = 12


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "embeddings").select("vec_id", "embedding")


def train_index_cells_job(spark: SparkSession, data_dir: str, n_cells: int = CELLS) -> DataFrame:
    return train_cells(_vectors(spark, data_dir), n_cells, 20)


def assign_index_cells_job(spark: SparkSession, data_dir: str, n_cells: int = CELLS) -> DataFrame:
    vectors = _vectors(spark, data_dir)
    return assign_cells(vectors, train_cells(vectors, n_cells, 20))


def _comparable(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.size("embedding") > 0).withColumn("dim", F.size("embedding"))


def knn_join_embeddings_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Exact k nearest neighbours (cosine) of every vector among the others of equal length."""
    v = _comparable(_vectors(spark, data_dir))
    items = v.withColumnRenamed("vec_id", "neighbor_id")
    return topk_join(v, items, k, query_id="vec_id", item_id="neighbor_id", group_cols=["dim"], exclude_self=True)


def indexed_knn_join_embeddings_job(
    spark: SparkSession, data_dir: str, k: int = 4, n_cells: int = CELLS, n_probe: int = EMBEDDING_PROBES
) -> DataFrame:
    """Approximate neighbours, scoring only the vectors of each query's nearest cells."""
    return indexed_neighbours(_vectors(spark, data_dir), k, n_cells, n_probe)


def indexed_neighbours(vectors: DataFrame, k: int, n_cells: int, n_probe: int) -> DataFrame:
    """vec_id, rank, neighbor_id, score: neighbours of equal length, found through cells learned for each length."""
    comparable = _comparable(vectors)
    lengths = sorted(r["dim"] for r in comparable.select("dim").distinct().collect())

    def of_length(length: int) -> DataFrame:
        v = comparable.where(F.col("dim") == length).select("vec_id", "embedding")
        cells = train_cells(v, n_cells, 20)
        items = v.join(assign_cells(v, cells).select("vec_id", "cell"), "vec_id").withColumnRenamed("vec_id", "neighbor_id")
        return probe_topk(
            v, items, cells, k, n_probe, query_id="vec_id", item_id="neighbor_id", normalize=False, exclude_self=True
        )

    return reduce(DataFrame.unionByName, [of_length(n) for n in lengths or [1]])


def _document_cells(spark: SparkSession, data_dir: str, n_cells: int):
    index = document_index(spark, data_dir)
    cells = train_index_cells(index, n_cells)
    location = f"{new_work_dir(spark, 'cell-index')}/index"
    return cell_index(index, cells, location), cells


def indexed_knn_join_job(
    spark: SparkSession, data_dir: str, k: int = 4, n_cells: int = INDEX_CELLS, n_probe: int = INDEX_PROBES
) -> DataFrame:
    """Benchmark questions against the documents index through learned cells."""
    index, cells = _document_cells(spark, data_dir, n_cells)
    return indexed_knn_join(_benchmark_questions(spark, data_dir), index, DEFAULT_EMBEDDER, cells, k, n_probe)


def fixed_cells(index: DataFrame, n_cells: int) -> DataFrame:
    """Cells centred on the embeddings of the n_cells entries with the smallest chunk ids."""
    first = index.select("chunk_id", "embedding").orderBy("chunk_id").limit(n_cells)
    w = Window.orderBy("chunk_id")
    return first.select(
        (F.row_number().over(w) - 1).cast("int").alias("cell"),
        F.col("embedding").cast("array<double>").alias("centroid"),
        F.lit(None).cast("bigint").alias("size"),
    )


def indexed_search_recall_job(
    spark: SparkSession, data_dir: str, k: int = 4, n_cells: int = 16, n_probe: int = 2
) -> DataFrame:
    """Share of the exact top k that cell probing finds, with cells fixed on the first entries."""
    index = document_index(spark, data_dir)
    cells = fixed_cells(index, n_cells)
    with_cell = cell_index(index, cells, normalize=False)
    questions = _benchmark_questions(spark, data_dir)
    exact = knn_join(questions, index, DEFAULT_EMBEDDER, k)
    qv = embed_questions(questions, DEFAULT_EMBEDDER).withColumnRenamed("_tkey", "_q")
    approx_by_text = probe_topk(
        qv.select("_q", "embedding"), with_cell.select("chunk_id", "embedding", "cell"), cells, k, n_probe,
        query_id="_q", item_id="chunk_id", normalize=False,
    )
    keyed = questions.select("question_id", F.md5("question").alias("_q"))
    approx = keyed.join(approx_by_text, "_q").drop("_q")
    return recall(exact, approx, "question_id", "chunk_id")


def answer_question_batch_indexed_job(
    spark: SparkSession, data_dir: str, n_cells: int = INDEX_CELLS, n_probe: int = INDEX_PROBES
) -> DataFrame:
    """The flagship answer batch, retrieving through learned cells of the library index."""
    index, work = library_index(spark, data_dir)
    cells = train_index_cells(index, n_cells)
    cindex = cell_index(index, cells, f"{work}/cell_index")

    def retriever(q, idx, embedder, k):
        return indexed_knn_join(q, cindex, embedder, cells, k, n_probe)

    questions = read_input(spark, data_dir, "questions").select("question_id", "question")
    return answer_and_store(questions, index, DEFAULT_EMBEDDER, f"{work}/answers", retriever=retriever)


# Equivalent SQL (DuckDB), over the input tables as views of the same names.

KNN_JOIN_EMBEDDINGS_SQL = r"""
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS d,
         list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) AS n2
  FROM embeddings WHERE embedding IS NOT NULL),
nz AS (SELECT * FROM v WHERE n2 > 0),
scored AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.e, b.e) / sqrt(a.n2 * b.n2) AS score
  FROM nz a JOIN nz b ON a.d = b.d AND a.vec_id <> b.vec_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id) AS INTEGER) AS rank
  FROM scored)
SELECT vec_id, rank, neighbor_id, score FROM ranked WHERE rank <= 4"""
