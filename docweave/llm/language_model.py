"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by classes: P(word) = P(class | state) *
P(word | class, state). The most frequent words fill classes of 32 and have
learned shares within their class. All other words are classed by a hash of
their last two characters, which tells much about language and grammar; their
shares within a class are their smoothed frequencies in the corpus. So every
word has a probability, also one never seen.

Word frequencies and the network are learned from all training documents. The
network learns by truncated backpropagation: windows of 32 tokens, with the
state carried from window to window to the end of the document. A small sample
gives it a common start. Then every task learns from the documents of its own
partition, and the weights of all tasks are averaged after each round. Scoring
carries the state the same way, so no text is cut.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import row_sample, saved

# Stands for the end of a document; no word can hold it.
END = b"\n"
CLASS_WORDS = 32
HEAD_CLASSES = 32
ENDING_CLASSES = 64
HIDDEN = 32
WINDOW = 32
# Documents, about, that give the network its start before it learns from all of them.
START_DOCS = 1500
# Rounds in which the tasks learn from all documents, each document in one of them.
ROUNDS = 4
# Texts that one task learns from at a time, and tokens that it gathers to put texts of like length together.
LEARN_SIDE_BY_SIDE = 128
GATHERED_TOKENS = 4_000_000
# Tokens that a step of the weights rests on, at least; the last windows of a long text are gathered.
STEP_TOKENS = 1500
# States whose class chances are computed at a time, so that they stay in a core's cache.
SOFTMAX_ROWS = 1024
# Blocks in which the weights of all tasks are added up.
WEIGHT_BLOCKS = 64
# Texts that are split into words at once, in bytes; a longer text goes alone.
SPLIT_BYTES = 4 << 20
# Texts that one task scores at a time.
SIDE_BY_SIDE = 2000
# Most frequent words whose counts every task holds; other words' counts are joined.
COMMON_WORDS = 100_000
# Other words that a task remembers the class of, before it starts anew.
REMEMBERED_WORDS = 200_000


def ending_class(word: bytes) -> int:
    """Class of a word outside the head, by its last two characters."""
    return zlib.crc32(word.decode("utf-8", "replace")[-2:].encode()) % ENDING_CLASSES


def split_texts(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """A few texts at a time: their distinct words in ASCII lower case, which word stands at each place, and the number of
    words in each text. Null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + SPLIT_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        part = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.slice(start, stop - start), "")))
        split = pc.ascii_split_whitespace(part)
        encoded = split.values.dictionary_encode()
        places, lengths = encoded.indices.to_numpy(), np.diff(split.offsets.to_numpy())
        # A text without words is split into one empty word.
        empty = pc.index(encoded.dictionary, "").as_py()
        if empty >= 0:
            places = places[places != empty]
            lengths[pc.binary_length(part).to_numpy() == 0] = 0
        yield encoded.dictionary, places, lengths
        start = stop


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts: `word`, `n`. The end of each document counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, places, _ in split_texts(batch["text"]):
                n = np.bincount(places, minlength=len(words))
                counts = pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], ["word", "n"])
                yield counts.filter(pa.array(n > 0))

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ends = docs.agg(F.lit(END.decode()).alias("word"), F.count("*").alias("n")).where("n > 0")
    return counts.union(ends)


class WordPlaces(dict):
    """Place of each common word; other words get the place of their ending class, after all common ones."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = self.common + ending_class(word)
        return place


@dataclass
class Vocabulary:
    """What every task that encodes texts knows of the corpus."""

    common: dict[bytes, int]
    head: list[bytes]
    tokens: int
    types: int
    # log10 of the sum over an ending class of (count + 1), one more for words never seen.
    ending_total: np.ndarray

    def __post_init__(self) -> None:
        n_head, rank = HEAD_CLASSES * CLASS_WORDS, {word: k for k, word in enumerate(self.head)}
        ids = [rank[word] if word in rank else n_head + ending_class(word) for word in self.common]
        self.ids = np.array([*ids, *range(n_head, n_head + ENDING_CLASSES)], np.int32)
        self.known_places()

    def known_places(self) -> None:
        self.found = WordPlaces(zip(self.common, range(len(self.common)), strict=True))
        self.found.common = len(self.common)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Places of words, which `ids` turns into the network's tokens."""
        if len(self.found) > len(self.common) + REMEMBERED_WORDS:
            self.known_places()
        return np.fromiter(map(self.found.__getitem__, words), np.int32, len(words))

    def encode(self, words: list[bytes]) -> np.ndarray:
        """The network's tokens: head words by rank; other words after them, by class."""
        return self.ids[self.places(words)]


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the common words and the totals of all words from a table of counts."""
    ending = F.crc32(F.right("word", F.lit(2)).cast("binary")) % ENDING_CLASSES
    # The least count that no more than COMMON_WORDS words reach; only those words leave their tasks.
    least, reached = 1 << 62, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        reached += row["words"]
        if reached > COMMON_WORDS:
            break
        least = row["n"]
    top = sorted(counts.where(F.col("n") >= least).collect(), key=lambda row: (-row["n"], row["word"]))
    common = {row["word"].encode(): row["n"] for row in top}
    # The end of a document is never looked up in the table of counts, however rare it is.
    common[END] = sum(row["n"] for row in counts.where(F.col("word") == END.decode()).collect())
    head = [END, *(w for w in common if w != END)][: HEAD_CLASSES * CLASS_WORDS]
    sums = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    total = np.ones(ENDING_CLASSES)
    for row in sums:
        total[row["ending"]] += row["n"] + row["types"]
    for word in head:
        # Head words have classes of their own.
        total[ending_class(word)] -= common[word] + (common[word] > 0)
    return Vocabulary(common, head, sum(r["n"] for r in sums), sum(r["types"] for r in sums), np.log10(total))


class Descent:
    """Adam on weights that change in place; `slopes` gathers the gradients of the next step."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps, self.tokens = weights, rate, 0, 0
        self.slopes, self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(3))

    def add(self, tokens: int) -> None:
        """Count the tokens whose gradients were added, and take a step once there are enough."""
        self.tokens += tokens
        if self.tokens >= STEP_TOKENS:
            self.step()

    def step(self) -> None:
        """Move the weights by the gradients gathered so far."""
        if not self.tokens:
            return
        self.steps += 1
        rate, spread = self.rate / (1 - 0.9**self.steps), 1 / math.sqrt(1 - 0.99**self.steps)
        for k, slope in self.slopes.items():
            mean, square = self.mean[k], self.square[k]
            slope /= self.tokens
            np.clip(slope, -1, 1, out=slope)
            # In place, so that no memory is taken for each step.
            mean *= 0.9
            mean += 0.1 * slope
            slope *= slope
            slope *= 0.01
            square *= 0.99
            square += slope
            np.sqrt(square, out=slope)
            slope *= spread
            slope += 1e-8
            np.divide(mean, slope, out=slope)
            slope *= rate
            self.weights[k] -= slope
            slope[...] = 0
        self.tokens = 0


def log_shares(
    states: np.ndarray, goals: np.ndarray, weights: np.ndarray, bias: np.ndarray, slopes: tuple[np.ndarray, ...] | None = None
) -> np.ndarray:
    """Natural log of each goal's share in the softmax of its state; `slopes` of weights, bias and states grow in place.

    Outcomes lie in rows and states in columns, so that sums and maxima run over whole rows at once.
    """
    logits = weights.T @ states.T
    logits += bias[:, None]
    logits -= logits.max(0)
    columns = np.arange(len(goals))
    own = logits[goals, columns]
    shares = np.exp(logits, out=logits)
    total = shares.sum(0)
    if slopes is not None:
        shares /= total
        shares[goals, columns] -= 1
        for slope, more in zip(slopes, ((shares @ states).T, shares.sum(1), shares.T @ weights.T), strict=True):
            slope += more
    return own - np.log(total)


class GatedNetwork:
    """A recurrent unit with one gate and a class-factored softmax, in numpy.

    Each token gives `gate, fresh = tanh(input + state @ recurrent)`. The share
    (1 + gate) / 2 of the state is kept, and `fresh` fills the rest.
    """

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        n_head, classes = HEAD_CLASSES * CLASS_WORDS, HEAD_CLASSES + ENDING_CLASSES

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)

        self.weights = {
            "input": normal(n_head + ENDING_CLASSES, 2 * HIDDEN),
            "recurrent": normal(HIDDEN, 2 * HIDDEN),
            "class": normal(HIDDEN, classes),
            "class_bias": np.zeros(classes, np.float32),
            "word": normal(HEAD_CLASSES, HIDDEN, CLASS_WORDS),
            "word_bias": np.zeros((HEAD_CLASSES, CLASS_WORDS), np.float32),
        }

    def advance(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One token for each text: the new state, and gate and fresh state side by side."""
        units = state @ self.weights["recurrent"]
        units += inputs
        np.tanh(units, out=units)
        fresh = units[:, HIDDEN:]
        new = state - fresh
        new *= 0.5 + 0.5 * units[:, :HIDDEN]
        new += fresh
        return new, units

    def log_chances(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log of each target's probability: of its class, and within it for head words.

        With `slopes`, adds the gradients there, and the one of the states under `states`.
        """
        w, n_head = self.weights, HEAD_CLASSES * CLASS_WORDS
        classes = np.where(targets < n_head, targets // CLASS_WORDS, targets - n_head + HEAD_CLASSES).astype(np.int16)
        # In order of class, so that the words of each head class lie together.
        order = np.argsort(classes, kind="stable")
        states, classes, words = states.take(order, 0), classes[order], targets[order] % CLASS_WORDS
        found, moves = np.empty(len(order), states.dtype), None if slopes is None else np.zeros_like(states)

        def add(at: slice, goals: np.ndarray, name: str, k: int | slice) -> np.ndarray:
            into = None if slopes is None else (slopes[name][k], slopes[f"{name}_bias"][k], moves[at])
            return log_shares(states[at], goals[at], w[name][k], w[f"{name}_bias"][k], into)

        for start in range(0, len(order), SOFTMAX_ROWS):
            at = slice(start, start + SOFTMAX_ROWS)
            found[at] = add(at, classes, "class", slice(None))
        ends = np.searchsorted(classes, np.arange(HEAD_CLASSES + 1)).tolist()
        for k, (start, end) in enumerate(pairwise(ends)):
            if end > start:
                found[start:end] += add(slice(start, end), words, "word", k)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if slopes is not None:
            slopes["states"] = moves.take(back, 0)
        return found[back]

    def learn(self, window: np.ndarray, targets: np.ndarray, state: np.ndarray, slopes: dict) -> tuple[np.ndarray, float]:
        """Backpropagate through one window (tokens by texts; target -1: none). Returns the last state and the loss."""
        w, steps = self.weights, len(window)
        states, units = np.empty((steps + 1, *state.shape), state.dtype), np.empty((*window.shape, 2 * HIDDEN), state.dtype)
        states[0], inputs = state, w["input"].take(window, 0)
        for k in range(steps):
            states[k + 1], units[k] = self.advance(inputs[k], states[k])
        flat = targets.reshape(-1)
        real = np.flatnonzero(flat >= 0)
        loss = -self.log_chances(states[1:].reshape(-1, HIDDEN).take(real, 0), flat[real], slopes).sum()
        into = np.zeros((len(flat), HIDDEN), state.dtype)
        into[real] = slopes.pop("states")
        into = into.reshape(steps, -1, HIDDEN)
        # How the new state moves with what the two tanh take in.
        keep = 0.5 * units[:, :, :HIDDEN]
        keep += 0.5
        rest = states[:-1] - units[:, :, HIDDEN:]
        rest *= 0.5
        # In place, since taking memory for every window costs more than the sums.
        moves = np.multiply(units, units, out=units)
        np.subtract(1, moves, out=moves)
        moves[:, :, :HIDDEN] *= rest
        moves[:, :, HIDDEN:] *= np.subtract(1, keep, out=rest)
        later, back = np.zeros_like(state), np.ascontiguousarray(w["recurrent"].T)
        for k in range(steps - 1, -1, -1):
            later += into[k]
            moves[k, :, :HIDDEN] *= later
            moves[k, :, HIDDEN:] *= later
            later *= keep[k]
            later += moves[k] @ back
        moves = moves.reshape(-1, 2 * HIDDEN)
        slopes["recurrent"] += states[:-1].reshape(-1, HIDDEN).T @ moves
        order = np.argsort(window.astype(np.int16), axis=None, kind="stable")
        used, starts = np.unique(window.reshape(-1)[order], return_index=True)
        slopes["input"][used] += np.add.reduceat(moves.take(order, 0), starts)
        return states[-1], float(loss)

    def learn_texts(self, texts: list[np.ndarray], descent: Descent) -> None:
        """Learn from whole texts side by side. The first input is the end token, as after another document."""
        texts = sorted(texts, key=len, reverse=True)
        lengths = np.array([len(t) for t in texts])
        state, last = np.zeros((len(texts), HIDDEN), np.float32), np.zeros(len(texts), np.int32)
        for start in range(0, lengths[0], WINDOW):
            # Texts are in order of length, so those that go on are always the first ones.
            active = int(np.searchsorted(-lengths, -start, side="left"))
            targets = np.full((min(WINDOW, lengths[0] - start), active), -1, np.int32)
            for k in range(active):
                part = texts[k][start : start + WINDOW]
                targets[: len(part), k] = part
            ids = np.concatenate([last[None, :active], np.maximum(targets[:-1], 0)])
            state, _ = self.learn(ids, targets, state[:active], descent.slopes)
            last = targets[-1]
            descent.add(int((targets >= 0).sum()))

    def fit(self, texts: list[np.ndarray], descent: Descent, passes: int = 1, batch: int = LEARN_SIDE_BY_SIDE) -> None:
        """`passes` passes over all texts, `batch` texts of like length side by side."""
        texts = sorted(texts, key=len)
        groups = [texts[k : k + batch] for k in range(0, len(texts), batch)]
        random = np.random.default_rng(5)
        for _ in range(passes):
            for g in random.permutation(len(groups)):
                self.learn_texts(groups[g], descent)
        descent.step()

    def text_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text, states carried over all its windows."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        texts = [texts[k] for k in order]
        lengths = np.array([len(t) for t in texts])
        found, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        last, inputs = np.zeros(len(texts), np.int32), self.weights["input"]
        for start in range(0, lengths[0], WINDOW):
            # Texts are in order of length, so those that go on are always the first ones.
            active = int(np.searchsorted(-lengths, -start, side="left"))
            goals = np.zeros((WINDOW, active), np.int32)
            for k in range(active):
                part = texts[k][start : start + WINDOW]
                goals[: len(part), k] = part
            states, targets, rows = [], [], []
            for k in range(min(WINDOW, lengths[0] - start)):
                n = int(np.searchsorted(-lengths, -(start + k), side="left"))
                state = self.advance(inputs.take(last[:n], 0), state[:n])[0]
                last = goals[k, :n]
                states.append(state)
                targets.append(last)
                rows.append(np.arange(n))
            chances = self.log_chances(np.concatenate(states), np.concatenate(targets))
            found += np.bincount(np.concatenate(rows), chances, len(texts))
        result = np.empty(len(texts))
        result[order] = found
        return result


def text_tokens(text: bytes) -> list[bytes]:
    """Words in ASCII lower case, then the end token."""
    return [*text.lower().split(), END]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Split every text once and save what learning and scoring need of it.

    `docs` has `doc_id`, `held_out` and `text`. Gives `row` (a number for each
    row), `doc_id`, `held_out`, `ids` (the network's tokens, 16 bits each) and
    `n_tokens`; from common words `n_known`, `log_counts` (sum of log10(count +
    1)) and `log_shares` (the same within their classes, for words outside the
    head); and `rare`, the other words, whose counts are joined later.
    """
    common, heads = vocabulary.common, HEAD_CLASSES * CLASS_WORDS
    names = ["row", "doc_id", "held_out", "ids", "n_tokens", "n_known", "log_counts", "log_shares", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words outside the common ones add nothing until their counts are joined.
        logs = np.append(np.log10(np.fromiter(common.values(), np.float64, len(common)) + 1), np.zeros(ENDING_CLASSES))
        # What a place adds to the shares within classes.
        outside = vocabulary.ids >= heads
        shares = np.where(outside, logs - vocabulary.ending_total[np.where(outside, vocabulary.ids - heads, 0)], 0.0)
        (end,) = vocabulary.places([END])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for words, at, lengths in split_texts(batch["text"]):
                part = batch.slice(done, len(lengths))
                # Every text is followed by the end token.
                stops = np.cumsum(lengths + 1)
                places = np.full(stops[-1], end, np.int32)
                is_word = np.ones(len(places), bool)
                is_word[stops - 1] = False
                places[is_word] = vocabulary.places(words.cast(pa.binary()).to_pylist())[at]
                ids = vocabulary.ids[places].astype("<u2")
                ids = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(np.append(0, 2 * stops).astype(np.int32)), pa.py_buffer(ids)]
                )
                # Other words of each text, and how often they occur there.
                other = np.flatnonzero(places[is_word] >= len(common))
                text = np.searchsorted(np.cumsum(lengths), other, side="right")
                pairs, times = np.unique(text * len(words) + at[other], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(part) + 1) * len(words)).astype(np.int32)
                rare = pa.MapArray.from_arrays(bounds, words.take(pa.array(pairs % len(words))), pa.array(times, pa.int64()))
                known = lengths + (common[END] > 0) - np.bincount(text, minlength=len(part))
                starts = stops - lengths - 1
                sums = [np.add.reduceat(values[places], starts) for values in (logs, shares)]
                rows = pa.array(np.arange(row, row + len(part)))
                numbers = [pa.array(lengths + 1, pa.int64()), pa.array(known, pa.int64()), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays([rows, part["doc_id"], part["held_out"], ids, *numbers, rare], names)
                row, done = row + len(part), done + len(part)

    schema = "row long, doc_id long, held_out boolean, ids binary, n_tokens long, n_known long, log_counts double"
    schema += ", log_shares double, rare map<string,long>"
    return saved(docs.select("doc_id", "held_out", "text").mapInArrow(run, schema), "encoded-texts")


def token_ids(column: pa.Array) -> list[np.ndarray]:
    """The network's tokens of each text, as `encode_texts` stored them."""
    return [np.frombuffer(ids, np.uint16).astype(np.int32) for ids in column.to_pylist()]


def start_network(encoded: DataFrame, start_docs: int) -> GatedNetwork:
    """A network that knows about `start_docs` documents, picked by a hash of their id and tokens."""
    rows = row_sample(encoded.select("doc_id", "ids"), start_docs, seed=11).select("ids").toArrow()
    network = GatedNetwork()
    if rows.num_rows:
        texts = sorted(token_ids(rows["ids"]), key=bytes)
        network.fit(texts, Descent(network.weights, rate=0.01), passes=3, batch=64)
    return network


def learn_round(encoded: DataFrame, network: GatedNetwork, rate: float) -> int:
    """Let every task learn from all texts of its partition, then average the weights by tokens learned.

    Changes the network and gives the number of tokens. Weights are added up in
    blocks on the executors, so the driver gets one set of them however many
    tasks there are.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens, gathered = GatedNetwork(), 0, 0
        own.weights = {name: values.copy() for name, values in network.weights.items()}
        descent = Descent(own.weights, rate)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for ids in token_ids(batch["ids"]):
                waiting.append(ids)
                gathered += len(ids)
                if gathered >= GATHERED_TOKENS:
                    own.fit(waiting, descent)
                    tokens, gathered, waiting = tokens + gathered, 0, []
        own.fit(waiting, descent)
        tokens += gathered
        if tokens:
            flat = np.concatenate([values.reshape(-1) for values in own.weights.values()]).astype(np.float64)
            yield weight_rows({k: (tokens, part * tokens) for k, part in enumerate(np.array_split(flat, WEIGHT_BLOCKS))})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for block, tokens, weights in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                before = sums.get(block, (0, 0.0))
                sums[block] = before[0] + tokens, before[1] + np.frombuffer(weights)
        if sums:
            yield weight_rows(sums)

    schema = "block int, tokens long, weights binary"
    rows = sorted(encoded.select("ids").mapInArrow(learn, schema).repartition("block").mapInArrow(add_up, schema).collect())
    if not rows:
        return 0
    flat, start = np.concatenate([np.frombuffer(row["weights"]) / row["tokens"] for row in rows]), 0
    for name, old in network.weights.items():
        network.weights[name] = flat[start : start + old.size].astype(np.float32).reshape(old.shape)
        start += old.size
    return rows[0]["tokens"]


def weight_rows(sums: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Blocks of weights, each summed over tokens, as rows: its number, the tokens and the doubles."""
    tokens, blocks = zip(*sums.values(), strict=True)
    columns = [pa.array(sums, pa.int32()), pa.array(tokens, pa.int64()), pa.array([b.tobytes() for b in blocks], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "tokens", "weights"])


def fit_network(encoded: DataFrame, start_docs: int = START_DOCS) -> GatedNetwork:
    """Fit the network on all documents: a start on a few of them, then rounds that together cover each one once."""
    network = start_network(encoded, start_docs)
    turn = F.pmod(F.xxhash64(F.lit(13), "row"), F.lit(ROUNDS))
    for k in range(ROUNDS):
        learn_round(encoded.where(turn == k), network, rate=0.01 / (k + 1))
    return network


def score_texts(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: GatedNetwork) -> DataFrame:
    """Log-likelihood of every whole text.

    Gives `doc_id`, `held_out`, `n_tokens` (words and the end), `n_known` (tokens that the corpus
    has), `train_tokens` (tokens of the corpus), `base_score` (log10
    probability by smoothed word frequency alone) and `score` (by the network).
    Null texts count as empty; rows may repeat or lack an id.
    """
    base_total = float(np.log10(vocabulary.tokens + vocabulary.types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SIDE_BY_SIDE):
                part = batch.slice(start, SIDE_BY_SIDE)
                chances = pa.array(network.text_chances(token_ids(part["ids"])) / np.log(10), pa.float64())
                yield part.drop_columns(["ids"]).append_column("network", chances)

    schema = encoded.drop("ids", "rare").withColumn("network", F.lit(0.0)).schema
    scored = saved(encoded.drop("rare").mapInArrow(run, schema), "text-scores")
    rare = encoded.select("row", F.explode("rare").alias("word", "times")).join(counts, "word")
    rare = rare.groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log_counts")
    )
    more = F.coalesce("more_log_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("network") + F.col("log_shares") + more).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model; one in seven is. Documents without an id are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Fit the model on the documents that are not held out and score all of them; see `score_texts`."""
    docs = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    counts = saved(corpus_counts(docs.where("NOT held_out")), "word-counts")
    vocabulary = build_vocabulary(counts)
    encoded = encode_texts(docs, vocabulary)
    return score_texts(encoded, counts, vocabulary, fit_network(encoded.where("NOT held_out")))
