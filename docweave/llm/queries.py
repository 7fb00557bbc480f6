"""Jobs over a folder of tables, each taking `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import toxicity
from docweave.llm.centroids import cluster_report, cluster_vectors
from docweave.llm.common import read_table
from docweave.llm.decontamination import contamination_report
from docweave.llm.encoding import tokenizer_file
from docweave.llm.language_model import language_model_scores
from docweave.llm.lattice import similar_vector_groups
from docweave.llm.mixing import mix_sources
from docweave.llm.sharding import shard_report
from docweave.llm.simhash import simhash_groups
from docweave.llm.token_counts import prefix_token_counts, total_tokens, words_within
from docweave.llm.token_files import token_file_documents, write_token_files
from docweave.llm.warc import archived_pages, captures, read_records, write_archives
from docweave.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 40


def token_files_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as token-id files and report what the files hold per document."""
    location = f"{new_work_dir(spark, 'token-files')}/shards"
    write_token_files(docs, location, tokenizer_file(TOKENIZER))
    return token_file_documents(spark, location)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token-id files: place, length and checksum of each, read from the files."""
    return token_files_of(spark, read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model learned from the other ones' words."""
    return language_model_scores(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and how many of its words fit into a model's context."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
    total = total_tokens(F.col("prefix_tokens"))
    return counts.select(
        "doc_id",
        "n_bytes",
        total.alias("n_tokens"),
        (total > CONTEXT_TOKENS).alias("over_limit"),
        words_within(F.col("prefix_tokens"), CONTEXT_TOKENS).alias("words_within_limit"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier fitted on the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(toxicity.learning_rows(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as WARC archives: what the joined records of each capture say, read from the archives."""
    location = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, data_dir, "pages"), location, date="2026-01-01T00:00:00Z")
    return archived_pages(captures(read_records(spark, location, keep_payload=False)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents replicated so that small sources weigh more, in one random order."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the sums of distances and a digest of its centroid."""
    return cluster_report(*cluster_vectors(read_table(spark, data_dir, "embeddings")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; all shards hold the same mixture of sources."""
    return shard_report(read_table(spark, data_dir, "documents"), SHARDS)
