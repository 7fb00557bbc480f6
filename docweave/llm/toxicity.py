"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

The classifier is a logistic regression on the words and word beginnings that
occur in a text. It is fitted on labelled texts together with counterfactuals:
each text that mentions a group is repeated with the group exchanged, and a
change of the score is penalised. A group that happens to be mentioned more
often in toxic texts then does not make a text toxic.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import map_batches, row_sample, saved

THRESHOLD = 0.3
# Labelled rows that the classifier is fitted on, about; a hash picks them when there are more.
SAMPLE_ROWS = 20_000
FEATURES = 4096
# Words that may be exchanged for each other without changing whether a text is toxic.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings of 4 to 6 letters, marked as such."""
    return (word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n))


def text_words(text: str | None) -> set[str]:
    """Distinct words of a text in lower case."""
    return set(_WORD.findall((text or "").lower()))


def exchanged(words: set[str], groups: tuple[tuple[str, ...], ...]) -> list[set[str]]:
    """The words of the text with its identity terms exchanged, once for each way to move on within their groups."""
    places = {word: (group, k) for group in groups for k, word in enumerate(group)}
    found = {word: places[word] for word in words & places.keys()}
    most = max((len(group) for group, _ in found.values()), default=1)
    return [
        (words - found.keys()) | {group[(k + step) % len(group)] for group, k in found.values()} for step in range(1, most)
    ]


class ToxicityModel:
    """Weights by feature and the weight of every text."""

    def __init__(self, weights: dict[str, float], bias: float, capacity: int = 400_000):
        self.weights, self.bias, self.capacity = weights, bias, capacity
        # The weighted features of words seen so far; most words have none.
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty text has that of no feature at all."""
        if len(self.known) > self.capacity:
            self.known.clear()
        found: set[str] = set()
        for word in text_words(text):
            features = self.known.get(word)
            if features is None:
                features = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if features:
                found.update(features)
        return float(_chance(np.array(self.bias + sum(self.weights[f] for f in sorted(found)))))


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit_weights(
    rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[int, list[int]]], n_features: int, fairness: float, ridge: float = 1e-3, steps: int = 300
) -> np.ndarray:
    """Logistic regression by Adam on feature lists; the last weight is the bias.

    `pairs` names a row and the features of its counterfactual. The mean square
    of the change in log-odds between both costs `fairness`.
    """

    def sparse(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.fromiter(chain.from_iterable(lists), np.int64)

    row, feature = sparse(rows)
    pair_row, pair_feature = sparse([x for _, x in pairs])
    base = np.array([r for r, _ in pairs], np.int64)
    weights, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(row, weights[feature], len(rows)) + weights[-1]
        error = (_chance(logits) - labels) / max(len(rows), 1)
        if pairs:
            other = np.bincount(pair_row, weights[pair_feature], len(pairs)) + weights[-1]
            change = 2 * fairness * (logits[base] - other) / len(pairs)
            error = error + np.bincount(base, change, len(rows))
        slope = np.append(np.bincount(feature, error[row], n_features), error.sum())
        if pairs:
            slope -= np.append(np.bincount(pair_feature, change[pair_row], n_features), change.sum())
        slope[:-1] += ridge * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_toxicity(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    n_features: int = FEATURES,
    fairness: float = 10.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on `text` and `toxic` (1 or 0) of labelled rows; rows without a label are ignored.

    Uses about `sample_rows` rows, picked by a hash of their `doc_id`, if the
    table has one, and text, and the
    `n_features` features whose share differs most between the two labels.
    Without any labelled row every text scores one half.
    """
    own_id = [name for name in labelled.columns if name == "doc_id"]
    labelled = labelled.where("toxic is not null").select(*own_id, F.coalesce("text", F.lit("")).alias("text"), "toxic")
    sample = row_sample(labelled, sample_rows, seed=7)
    # Equal texts are dealt one by one, by their ids.
    sample = saved(sample.repartition(F.xxhash64(*sample.columns)).select("text", "toxic"), "labelled")
    totals = {row["toxic"] > 0: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_rows, clean_rows = totals.get(True, 0), totals.get(False, 0)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for feature in set(chain.from_iterable(map(word_features, text_words(text)))):
                found.setdefault(feature, [0, 0])[toxic > 0] += 1
        clean, toxic = zip(*found.values(), strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["feature", "clean", "toxic"])

    counts = map_batches(sample, count, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    gap = F.col("toxic") / (toxic_rows + 1.0) - F.col("clean") / (clean_rows + 1.0)
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 3.0) / (toxic_rows + clean_rows + 3.0))
    best = counts.orderBy(F.desc(F.abs(gap) / spread), "feature").limit(n_features).select("feature").collect()
    names = sorted({row["feature"] for row in best} | set(chain.from_iterable(map(word_features, chain(*identity_terms)))))
    places = {name: k for k, name in enumerate(names)}

    def encode(words: set[str]) -> list[int]:
        return sorted(places[f] for f in set(chain.from_iterable(map(word_features, words))) & places.keys())

    def prepare(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [text_words(text) for text in batch["text"].to_pylist()]
        own = pa.array([encode(w) for w in words], pa.list_(pa.int32()))
        swaps = pa.array([[encode(x) for x in exchanged(w, identity_terms)] for w in words], pa.list_(pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), own, swaps], ["toxic", "features", "swaps"])

    rows = map_batches(sample, prepare, "toxic int, features array<int>, swaps array<array<int>>").collect()
    rows = sorted(rows, key=lambda r: (r["toxic"], r["features"]))
    pairs = [(k, swap) for k, row in enumerate(rows) for swap in row["swaps"]]
    labels = np.array([row["toxic"] > 0 for row in rows], float)
    *weights, bias = fit_weights([r["features"] for r in rows], labels, pairs, len(names), fairness)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights, strict=True) if w}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and `score`, the probability that `text` is toxic, of every row; null texts count as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array(list(map(model.score, batch["text"].to_pylist())), pa.float64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose `text` scores below the threshold, with all their columns."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(batch.schema.names.index("text")).to_pylist()
        return batch.filter(pa.array([model.score(text) < threshold for text in texts], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def learning_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """`doc_id`, `text` and `toxic` of about `sample_rows` documents whose labels may be learned from; one in four is held out.

    The labels are picked first, by a hash, and sent to the documents, so no text is shuffled.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), "toxic").where(~held_out(F.col("_id")) & F.col("toxic").isNotNull())
    picked = row_sample(labels.distinct(), sample_rows, seed=7)
    # About `sample_rows` pairs of an id and a label, however many labels there are.
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).drop("_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
