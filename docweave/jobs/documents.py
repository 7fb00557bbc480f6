"""Jobs over the parsed `documents` table with `benchmark` and `conversations` questions.

Each documents row is a parsed text with path '<source>/<doc_id>.txt'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.jobs.common import documents, read_input, stored_index
from docweave.operators.chunking import BpeLength, TokenizerLength, chunk_by_words, chunk_ids, chunk_recursive, explode_chunks
from docweave.operators.embedding import DEFAULT_EMBEDDER, OnnxEmbedder, embed_text
from docweave.operators.generation import OfflineModel, cited_labels, generate
from docweave.operators.index import unique_chunks
from docweave.operators.prompting import assemble_context, render_prompt
from docweave.operators.retrieval import knn_join, knn_join_per_document, similarity_search
from docweave.plans.answering import answer_questions
from docweave.operators.matching import find_passages

DEFAULT_QUESTION = "Who must approve an exception to this policy?"


def _benchmark_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("question_id"), F.col("text").alias("question")
    )


def word_chunk_stage(spark: SparkSession, data_dir: str, size: int = 1024, overlap: int = 256) -> DataFrame:
    return chunk_by_words(documents(spark, data_dir), "text", size, overlap)


def chunk_rows(spark: SparkSession, data_dir: str, size: int = 1024, overlap: int = 256) -> DataFrame:
    """doc_id, path, chunk_index, chunked_text, chunk_id of the word chunks."""
    staged = word_chunk_stage(spark, data_dir, size, overlap)
    return chunk_ids(explode_chunks(staged, ("doc_id", "path")))


def document_index(spark: SparkSession, data_dir: str, size: int = 1024, overlap: int = 256) -> DataFrame:
    """The stored index of the documents' word chunks."""
    return stored_index(chunk_rows(spark, data_dir, size, overlap), "document-index")


def chunk_by_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word windows of 1024 words with 256 of overlap for every document."""
    return word_chunk_stage(spark, data_dir).select("doc_id", "path", "chunked_text", "chunker_status")


def chunk_by_characters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive separator split, 1024 characters with 256 of overlap."""
    return chunk_recursive(documents(spark, data_dir), "text", 1024, 256, spread_key="path").select(
        "doc_id", "path", "chunked_text", "chunker_status"
    )


def chunk_by_model_tokens_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Recursive split measured in tokens of a `tokenizers` model (1024 / 256 tokens).

    The default tokenizer is the byte-level BPE vocabulary shipped for offline use.
    """
    if tokenizer is None:
        import os

        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chunk_recursive(
        documents(spark, data_dir), "text", 1024, 256, length=TokenizerLength(tokenizer), spread_key="path"
    ).select("doc_id", "path", "chunked_text", "chunker_status")


def chunk_by_bpe_tokens_job(spark: SparkSession, data_dir: str, encoding: str = "byte_bpe_50k") -> DataFrame:
    """Recursive split measured in tokens of a named byte-pair encoding (1024 / 256 tokens)."""
    return chunk_recursive(
        documents(spark, data_dir), "text", 1024, 256, length=BpeLength(encoding), spread_key="path"
    ).select("doc_id", "path", "chunked_text", "chunker_status")


def explode_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_chunks(word_chunk_stage(spark, data_dir), ("doc_id", "path")).select(
        "doc_id", "path", "chunk_index", "chunked_text"
    )


def chunk_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_rows(spark, data_dir).select("doc_id", "path", "chunk_index", "chunked_text", "chunk_id")


def unique_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_chunks(chunk_rows(spark, data_dir)).select("chunk_id", "chunked_text", "sources", "n_sources")


def embed_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every distinct word chunk of the documents with the model stored in the embedder_files table."""
    files = {r["file_name"]: bytes(r["content"]) for r in read_input(spark, data_dir, "embedder_files").collect()}
    embedder = OnnxEmbedder(files["model.onnx"], files["tokenizer.json"].decode("utf-8"), dim=128)
    chunks = chunk_ids(explode_chunks(chunk_by_words(documents(spark, data_dir), "text", 1024, 256)))
    texts = chunks.groupBy("chunk_id").agg(F.first("chunked_text").alias("chunked_text"))
    return embed_text(texts, "chunked_text", embedder).select("chunk_id", "embedding")


def embed_text_hashed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline hashing embedding of every benchmark text."""
    bench = read_input(spark, data_dir, "benchmark").select("item_id", "text")
    return embed_text(bench, "text", DEFAULT_EMBEDDER).select("item_id", "embedding")


def knn_join_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Exact top-k chunks for every benchmark question."""
    return knn_join(_benchmark_questions(spark, data_dir), document_index(spark, data_dir), DEFAULT_EMBEDDER, k)


def similarity_search_job(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION, k: int = 4) -> DataFrame:
    return similarity_search(document_index(spark, data_dir), question, DEFAULT_EMBEDDER, k)


def knn_join_per_document_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return knn_join_per_document(_benchmark_questions(spark, data_dir), chunk_rows(spark, data_dir), DEFAULT_EMBEDDER, k)


def _benchmark_context(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    qt = _benchmark_questions(spark, data_dir)
    hits = knn_join(qt, document_index(spark, data_dir), DEFAULT_EMBEDDER, k)
    return assemble_context(qt, hits)


def assemble_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _benchmark_context(spark, data_dir).select("question_id", "context", "labels")


def render_prompt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_prompt(_benchmark_context(spark, data_dir)).select("question_id", "prompt")


def generate_offline_job(spark: SparkSession, data_dir: str, max_tokens: int = 200) -> DataFrame:
    prompts = render_prompt(_benchmark_context(spark, data_dir))
    out = generate(prompts, OfflineModel(), max_tokens)
    return out.select(
        "question_id", "answer", cited_labels(F.col("answer"), F.col("labels")).alias("citations"), "status"
    )


def answer_benchmark_over_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end slice: word chunks of 128 / 32, exact top 4, offline answers."""
    index = document_index(spark, data_dir, 128, 32)
    return answer_questions(_benchmark_questions(spark, data_dir), index, DEFAULT_EMBEDDER)


def answer_conversation_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user turn of the conversation log answered on its own, 1024 / 256 word chunks.

    The answer depends only on the text, so each distinct text is answered
    once and joined back to all of its turns, repeated turns included.
    """
    turns = read_input(spark, data_dir, "conversations").where(F.col("role") == "user")
    key = F.coalesce(F.md5("text"), F.lit("null"))
    keyed = turns.select("conv_id", "turn", key.alias("question_id"))
    qt = turns.select(key.alias("question_id"), F.col("text").alias("question")).dropDuplicates(["question_id"])
    answers = answer_questions(qt, document_index(spark, data_dir), DEFAULT_EMBEDDER)
    return keyed.join(answers, "question_id").select("conv_id", "turn", "answer", "citations", "status")


def benchmark_retrieval_hits_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Whether retrieval ranks a source document of each verbatim benchmark passage."""
    docs = documents(spark, data_dir)
    bench = read_input(spark, data_dir, "benchmark").where(F.length("text") > 0).select("item_id", "text")
    holders = find_passages(docs, bench, text_col="text", doc_key="path", passage_id="item_id", passage_col="text")
    qt = bench.select(F.col("item_id").alias("question_id"), F.col("text").alias("question"))
    hits = knn_join(qt, document_index(spark, data_dir, 128, 32), DEFAULT_EMBEDDER, k)
    hit_paths = hits.select(
        F.col("question_id").alias("item_id"), "rank", F.explode(F.col("sources.path")).alias("path")
    )
    # One pass over the holders, since finding them reads every text.
    ranks = hit_paths.groupBy("item_id", "path").agg(F.min("rank").alias("rank"))
    found = holders.join(ranks, ["item_id", "path"], "left").groupBy("item_id").agg(
        F.countDistinct("path").alias("n_docs"), F.min("rank").alias("best_rank")
    )
    return found.select(
        "item_id", "n_docs", F.col("best_rank").cast("int"), F.col("best_rank").isNotNull().alias("hit")
    )


# Equivalent SQL (DuckDB), over the input tables as views of the same names.
# Each query restates one job declaratively; tests compare the two.

WORD_PATTERN_SQL = r"'[^ \t\n\x0B\f\r]+'"


def word_chunk_ctes(size: int, overlap: int) -> str:
    """CTEs docs, staged, chunk_rows (with chunk_id) and entries for word chunks of documents."""
    step = size - overlap
    return rf"""
docs AS (
  SELECT doc_id, coalesce(source, '') || '/' || CAST(doc_id AS VARCHAR) || '.txt' AS path, text,
         regexp_extract_all(text, {WORD_PATTERN_SQL}) AS w
  FROM documents),
staged AS (
  SELECT doc_id, path,
         CASE WHEN text IS NULL OR len(w) = 0 THEN CAST([] AS VARCHAR[])
              ELSE list_transform(range(0, greatest(len(w) - {overlap + 1}, 0) + 1, {step}),
                                  lambda s: array_to_string(w[s + 1 : s + {size}], ' ')) END AS chunked_text,
         CASE WHEN text IS NULL THEN 'ERROR: the document text is null' ELSE 'SUCCESS' END AS chunker_status
  FROM docs),
chunk_rows AS (
  SELECT doc_id, path, CAST(generate_subscripts(chunked_text, 1) - 1 AS INTEGER) AS chunk_index,
         unnest(chunked_text) AS chunked_text
  FROM staged WHERE chunker_status = 'SUCCESS'),
chunk_id_rows AS (SELECT *, md5(chunked_text) AS chunk_id FROM chunk_rows),
entries AS (
  SELECT chunk_id, min(chunked_text) AS chunked_text,
         list_sort(list(DISTINCT {{'path': path, 'chunk_index': chunk_index}})) AS sources
  FROM chunk_id_rows GROUP BY chunk_id)"""


def sparse_embedding_cte(name: str, source: str, key: str, text: str) -> str:
    """CTE `name`(key, bucket, v): the non-zero buckets of the hashing embedding."""
    return rf"""
{name}_words AS (
  SELECT {key}, unnest(list_distinct(regexp_extract_all({text}, {WORD_PATTERN_SQL}))) AS word FROM {source}),
{name} AS (
  SELECT {key}, CAST(('0x' || substr(md5(word), 1, 8)) AS BIGINT) % 256 AS bucket,
         sum(CASE WHEN substr(md5(word), 9, 1) < '8' THEN 1 ELSE -1 END) AS v
  FROM {name}_words GROUP BY ALL)"""


def knn_ctes(k: int, questions: str) -> str:
    """CTE hits(question_id, rank, chunk_id, score, chunked_text, sources) over `entries`."""
    return rf"""
qrows AS ({questions}),
{sparse_embedding_cte("qsparse", "qrows", "question_id", "question")},
{sparse_embedding_cte("esparse", "entries", "chunk_id", "chunked_text")},
qnorm AS (SELECT question_id, sum(v * v) AS n2 FROM qsparse GROUP BY question_id HAVING sum(v * v) > 0),
enorm AS (SELECT chunk_id, sum(v * v) AS n2 FROM esparse GROUP BY chunk_id HAVING sum(v * v) > 0),
dots AS (
  SELECT q.question_id, e.chunk_id, sum(q.v * e.v) AS dot
  FROM qsparse q JOIN esparse e ON q.bucket = e.bucket GROUP BY ALL),
scored AS (
  SELECT q.question_id, e.chunk_id,
         CAST(coalesce(d.dot, 0) AS DOUBLE) / sqrt(CAST(q.n2 AS DOUBLE) * CAST(e.n2 AS DOUBLE)) AS score
  FROM qnorm q CROSS JOIN enorm e
  LEFT JOIN dots d ON d.question_id = q.question_id AND d.chunk_id = e.chunk_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank
  FROM scored),
hits AS (
  SELECT r.question_id, r.rank, r.chunk_id, r.score, e.chunked_text, e.sources
  FROM ranked r JOIN entries e USING (chunk_id) WHERE r.rank <= {k})"""


BENCHMARK_QUESTIONS_SQL = "SELECT item_id AS question_id, text AS question FROM benchmark"

CONTEXT_CTES = r"""
ctx AS (
  SELECT question_id,
         string_agg('[' || regexp_replace(sources[1].path, '^.*/', '') || '-' || CAST(sources[1].chunk_index AS VARCHAR)
                    || '] ' || chunked_text, chr(10) ORDER BY rank) AS context,
         list(regexp_replace(sources[1].path, '^.*/', '') || '-' || CAST(sources[1].chunk_index AS VARCHAR)
              ORDER BY rank) AS labels
  FROM hits GROUP BY question_id),
contexts AS (
  SELECT q.question_id, q.question, coalesce(c.context, '') AS context,
         coalesce(c.labels, CAST([] AS VARCHAR[])) AS labels
  FROM qrows q LEFT JOIN ctx c USING (question_id))"""


def answer_ctes(max_tokens: int) -> str:
    return rf"""
answered AS (
  SELECT question_id, question, labels,
         CASE WHEN question IS NULL THEN NULL
              WHEN context = '' THEN ''
              ELSE array_to_string(regexp_extract_all(split_part(context, chr(10), 1), {WORD_PATTERN_SQL})[1 : {max_tokens}], ' ')
         END AS answer
  FROM contexts),
answers AS (
  SELECT question_id, question, answer,
         CASE WHEN answer IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_filter(labels, lambda l: contains(answer, '[' || l || ']')) END AS citations,
         CASE WHEN question IS NULL THEN 'ERROR: the question is null' ELSE 'SUCCESS' END AS status
  FROM answered)"""


CHUNK_BY_WORDS_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "\nSELECT doc_id, path, chunked_text, chunker_status FROM staged"
)
EXPLODE_CHUNKS_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "\nSELECT doc_id, path, chunk_index, chunked_text FROM chunk_rows"
)
CHUNK_IDS_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "\nSELECT doc_id, path, chunk_index, chunked_text, chunk_id FROM chunk_id_rows"
)
UNIQUE_CHUNKS_SQL = (
    "WITH" + word_chunk_ctes(1024, 256)
    + "\nSELECT chunk_id, chunked_text, sources, CAST(len(sources) AS INTEGER) AS n_sources FROM entries"
)
EMBED_TEXT_HASHED_SQL = (
    "WITH" + sparse_embedding_cte("bsparse", "benchmark", "item_id", "text") + r"""
SELECT b.item_id, list(CAST(coalesce(s.v, 0) AS FLOAT) ORDER BY g.i) AS embedding
FROM benchmark b CROSS JOIN range(256) g(i)
LEFT JOIN bsparse s ON s.item_id = b.item_id AND s.bucket = g.i
GROUP BY b.item_id"""
)
KNN_JOIN_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL)
    + "\nSELECT question_id, rank, chunk_id, score, chunked_text, sources FROM hits"
)
ASSEMBLE_CONTEXT_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL) + "," + CONTEXT_CTES
    + "\nSELECT question_id, context, labels FROM contexts"
)
GENERATE_OFFLINE_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL) + "," + CONTEXT_CTES + ","
    + answer_ctes(200) + "\nSELECT question_id, answer, citations, status FROM answers"
)
ANSWER_BENCHMARK_OVER_DOCUMENTS_SQL = (
    "WITH" + word_chunk_ctes(128, 32) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL) + "," + CONTEXT_CTES + ","
    + answer_ctes(200) + "\nSELECT question_id, question, answer, citations, status FROM answers"
)
SIMILARITY_SEARCH_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + ","
    + knn_ctes(4, "SELECT CAST(0 AS BIGINT) AS question_id, '" + DEFAULT_QUESTION.replace("'", "''") + "' AS question")
    + "\nSELECT rank, chunk_id, score, chunked_text, sources FROM hits"
)
BENCHMARK_RETRIEVAL_HITS_SQL = (
    "WITH" + word_chunk_ctes(128, 32) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL) + r""",
holders AS (
  SELECT b.item_id, d.path FROM benchmark b JOIN docs d ON length(b.text) > 0 AND contains(d.text, b.text)),
hit_paths AS (SELECT question_id AS item_id, rank, unnest(sources).path AS path FROM hits),
best AS (
  SELECT h.item_id, min(h.rank) AS best_rank FROM hit_paths h
  WHERE EXISTS (SELECT 1 FROM holders o WHERE o.item_id = h.item_id AND o.path = h.path) GROUP BY h.item_id)
SELECT n.item_id, n.n_docs, CAST(b.best_rank AS INTEGER) AS best_rank, b.best_rank IS NOT NULL AS hit
FROM (SELECT item_id, count(DISTINCT path) AS n_docs FROM holders GROUP BY item_id) n
LEFT JOIN best b USING (item_id)"""
)
KNN_JOIN_PER_DOCUMENT_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + "," + knn_ctes(4, BENCHMARK_QUESTIONS_SQL) + r""",
per_doc AS (SELECT path, chunk_id, CAST(min(chunk_index) AS INTEGER) AS chunk_index FROM chunk_id_rows GROUP BY ALL),
doc_ranked AS (
  SELECT s.question_id, p.path, s.chunk_id, s.score, p.chunk_index,
         CAST(row_number() OVER (PARTITION BY s.question_id, p.path ORDER BY s.score DESC, s.chunk_id) AS INTEGER) AS rank
  FROM scored s JOIN per_doc p USING (chunk_id))
SELECT question_id, path, rank, chunk_id, score, chunk_index FROM doc_ranked WHERE rank <= 4"""
)
ANSWER_CONVERSATION_QUESTIONS_SQL = (
    "WITH" + word_chunk_ctes(1024, 256) + ","
    + knn_ctes(
        4,
        "SELECT DISTINCT coalesce(md5(text), 'null') AS question_id, text AS question "
        "FROM conversations WHERE role = 'user'",
    )
    + "," + CONTEXT_CTES + "," + answer_ctes(200) + r"""
SELECT c.conv_id, c.turn, a.answer, a.citations, a.status
FROM conversations c JOIN answers a ON coalesce(md5(c.text), 'null') = a.question_id
WHERE c.role = 'user'"""
)
