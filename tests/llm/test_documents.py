"""Operators on documents against plain Python over small tables with odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from functools import cache
from math import exp, log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docweave.llm import decontamination, language_model, mixing, queries, simhash, token_counts, token_files, toxicity
from docweave.llm.common import row_sample
from docweave.llm.encoding import WordEncoder, read_definition

SCHEMA = "doc_id long, text string, source string, score string"
WORDS = [f"w{k}" for k in range(60)]


def make_rows() -> list[tuple]:
    """Invented texts: plain ones, copies, near copies, null, empty and blank ones, a long one, repeated and missing ids."""
    random = np.random.default_rng(4)
    texts = [" ".join(random.choice(WORDS, 80)) for _ in range(30)]
    texts += [texts[0], texts[1] + " End", texts[2].upper(), None, "", " \n\t", "É ß <|endoftext|> it's 漢字", "one two", "long " * 30_000]
    rows = [(k, text, f"s{k % 3}" if k % 7 else None, "x") for k, text in enumerate(texts)]
    return [*rows, rows[4], (None, texts[5], "s0", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(make_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


load_tokenizer = cache(Tokenizer.from_file)


def ids(tokenizer: str, text: str | None) -> list[int]:
    return load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_token_files_give_back_all_ids(spark, docs, tokenizer, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer)
    got = token_files.token_file_documents(spark, f"{scratch}/ids").orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(make_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        own = np.array([*ids(tokenizer, text), 1], "<u4")
        assert tuple(row) == (doc_id, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_token_blocks_are_exact():
    for n in (0, 1, 1000):
        values = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert np.array_equal(token_files.unpack_block(token_files.pack_block(values)), values)


def test_words_encoded_together_equal_whole_texts(tokenizer):
    random = np.random.default_rng(5)
    letters = [*map(chr, range(1, 0x3000)), *map(chr, range(0xAC00, 0xAC40)), "\U0001f600", *" " * 4000]
    texts = ["".join(random.choice(letters, 200)) for _ in range(300)]
    encoder = WordEncoder(read_definition(tokenizer), capacity=2_000)
    for at in range(0, len(texts), 50):
        part = texts[at : at + 50]
        for text, found in zip(part, encoder.text_ids([t.encode() for t in part]), strict=True):
            assert np.frombuffer(found, "<u4").tolist() == ids(tokenizer, text)


def test_words_that_differ_in_case_and_punctuation_share_one_entry(tokenizer):
    encoder = WordEncoder(read_definition(tokenizer))
    text = " Harbour harbour, HARBOUR! (harbour) harbour's "
    assert np.frombuffer(next(encoder.text_ids([text.encode()])), "<u4").tolist() == ids(tokenizer, text)
    assert set(encoder.known) == {b"", b"harbour", b",", b"!", b"(harbour", b")", b"harbour's"}


def test_empty_table_gives_no_tokens(spark, docs, tokenizer, scratch):
    token_files.write_token_files(docs.where("false"), f"{scratch}/ids", tokenizer)
    assert token_files.token_file_documents(spark, f"{scratch}/ids").count() == 0


def test_every_word_prefix_has_its_exact_token_count(docs, tokenizer):
    counts = token_counts.prefix_token_counts(docs.where("length(text) < 1000 or text is null"), tokenizer)
    for row in counts.join(docs, "doc_id").collect():
        pieces = (row["text"] or "").split()
        assert row["prefix_tokens"] == [len(ids(tokenizer, " ".join(pieces[:k]))) for k in range(len(pieces) + 1)]


def test_text_cut_to_a_budget_fits(docs, tokenizer):
    counts = token_counts.prefix_token_counts(docs, tokenizer).join(docs.where("text is not null"), "doc_id")
    fit = token_counts.words_within(F.col("prefix_tokens"), 20)
    for row in counts.select("text", token_counts.cut_to_words(F.col("text"), fit).alias("cut")).collect():
        assert row["text"].startswith(row["cut"]) and len(ids(tokenizer, row["cut"])) <= 20


def test_simhash_groups_match_all_pairs(docs):
    def fingerprint(text):
        own = words(text)
        shingles = [" ".join(own[k : k + 4]) for k in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = {r[0]: fingerprint(r[1]) for r in make_rows() if r[0] is not None}
    group = {k: k for k in known}
    for _ in known:
        group = {a: min(group[b] for b in known if (known[a] ^ known[b]).bit_count() <= 4) for a in known}
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(make_rows())
    for row in got:
        if row["doc_id"] is None:
            assert row["component_id"] is None
        else:
            assert row["fingerprint"] % 2**64 == known[row["doc_id"]] and row["component_id"] == group[row["doc_id"]]
    assert simhash.simhash_groups(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    one, two, three = (" ".join(WORDS[k : k + 20]) for k in (0, 20, 40))
    rows = [(7, one), (7, one), (3, one), (None, one), (None, two), (None, two), (5, three), (5, two + " " + three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter(map(tuple, corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()))
    assert got == Counter([(3, one), (None, two), *rows[6:]])


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_sliced_comparison_and_block_masks_find_every_link(radius):
    random = np.random.default_rng(radius)
    prints = random.integers(0, 2**64, 300, dtype=np.uint64)
    near = prints[:200].copy()
    for k in range(200):
        for bit in random.integers(0, 64, k % 9):
            near[k] ^= np.uint64(1) << np.uint64(bit)
    prints = np.concatenate([prints, near])
    linked = np.bitwise_count(prints[:, None] ^ prints) <= radius
    labels = np.arange(len(prints))
    for _ in range(10):
        labels = np.where(linked, labels, len(prints)).min(1)
    assert np.array_equal(simhash.local_groups(prints, radius), labels)
    for n in (100, 10**9):
        masks = np.array(simhash.block_masks(n, radius), np.uint64)
        a, b = np.nonzero(linked)
        assert ((prints[a, None] ^ prints[b, None]) & masks == 0).any(1).all()


def test_decontamination_matches_a_full_scan(spark, docs):
    text = make_rows()
    items = [(1, " ".join(text[0][1].split()[5:25])), (2, "ONE, two!"), (3, None), (4, ""), (5, text[3][1][:60]), (5, text[3][1][:60]), (None, "漢字"), (6, "w1 w2")]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def split(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    def scan(value):
        own, hit, found = split(value), set(), set()
        for item, passage in items:
            passage = split(passage)
            n = min(10, len(passage))
            for k in range(len(passage) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == passage[k : k + n]:
                        hit.update(range(at, at + n))
                        found |= {str(item)} if item is not None else set()
        return len(own), len(hit), len(found), bool(hit)

    columns = ["n_words", "n_hit", "n_items", "contaminated"]
    got = Counter((r["doc_id"], *(r[c] for c in columns)) for r in decontamination.contamination_report(docs, bench).collect())
    assert got == Counter((r[0], *scan(r[1])) for r in text)
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == sum(not scan(r[1])[3] for r in text)
    cut = decontamination.remove_spans(docs, bench).collect()
    assert sum(len(split(r["text"])) for r in cut) == sum(scan(r[1])[0] - scan(r[1])[1] for r in text)
    assert decontamination.remove_contaminated(docs, bench.where("false")).count() == len(text)


def test_mixture_meets_its_weights_and_repeats_itself(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 5000) < 300 and abs(counts[None] - 15_000) < 600
    copies = Counter(r["n"] for r in mixed.where("source is null").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    # The mean is 7.5; the share of 7 copies is that of a Poisson distribution.
    assert abs(copies[7] / 2000 - exp(-7.5) * 7.5**7 / 5040) < 0.03
    assert mixed.exceptAll(mixing.mix_sources(rows.repartition(7), weights)).count() == 0
    assert mixing.mix_sources(rows.where("false")).count() == 0


def test_copies_follow_the_inverted_poisson_distribution(spark):
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.when(F.col("id") % 3 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    got = Counter(r["doc_id"] for r in mixing.mix_sources(rows, weights, seed=5).collect())
    for row in rows.withColumn("place", mixing.uniform(F.col("doc_id"), F.col("text"), seed=5)).collect():
        rate = 225 / 600 if row["source"] else 675 / 300
        copies, chance = 0, exp(-rate)
        reached = chance
        while reached < row["place"]:
            copies += 1
            chance *= rate / copies
            reached += chance
        assert got[row["doc_id"]] == copies


def test_stages_leave_columns_of_any_name_alone(spark, docs):
    names = ["copy", "doc", "row", "place", "steps", "copies", "key", "ranges", "_key", "_row", "_order", "toxic", "component_id"]
    wide = docs.select("*", *[F.lit(k + 7).alias(name) for k, name in enumerate(names)])
    benchmark = spark.createDataFrame([("a", make_rows()[3][1])], "item_id string, text string")
    stages = [
        lambda d: corpus_pipeline.remove_near_duplicates(spark, d, ""),
        lambda d: corpus_pipeline.mix(spark, d, ""),
        lambda d: decontamination.remove_contaminated(d, benchmark),
        lambda d: decontamination.remove_spans(d, benchmark),
    ]
    for stage in stages:
        got = stage(wide)
        assert got.columns == wide.columns
        plain = Counter(map(tuple, stage(docs).select("doc_id", "text").collect()))
        assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == plain
        assert {tuple(r[name] for name in names) for r in got.collect()} == {tuple(range(7, 7 + len(names)))}


def test_mixing_keeps_odd_rows(docs):
    assert mixing.mix_sources(docs, epochs=200.0).select("doc_id", "text").distinct().count() == len({r[:2] for r in make_rows()})


def test_language_model_counts_and_probabilities(docs):
    got = language_model.language_model_scores(docs).collect()
    tokens = [(r[0], [*words(r[1]), "\n"]) for r in make_rows()]
    held = {d for d, _ in tokens if d is not None and zlib.crc32(str(d).encode()) % 7 == 2}
    corpus = Counter(w for d, own in tokens if d not in held for w in own)
    total = sum(corpus.values())
    expected = Counter()
    for d, own in tokens:
        base = sum(log10((corpus[w] + 1) / (total + len(corpus) + 1)) for w in own)
        expected[d, d in held, len(own), sum(corpus[w] > 0 for w in own), total, round(base, 5)] += 1
    assert Counter((*r[:5], round(r["base_score"], 5)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)


def test_texts_are_split_together_as_one_by_one(monkeypatch):
    monkeypatch.setattr(language_model, "SPLIT_BYTES", 20)
    texts = ["", " The the\tcat\r\n", None, "\x0b \x0c", "ÄB Äb\u00a0c \u2003 d", "a long text that goes alone, THAT one", "x"]
    got = []
    for words, places, lengths in language_model.split_texts(pa.array(texts)):
        found = iter(words.take(pa.array(places)).to_pylist())
        got += [[next(found).encode() for _ in range(n)] for n in lengths]
        assert next(found, None) is None
    assert got == [language_model.text_tokens((text or "").encode())[:-1] for text in texts]


def test_network_learns_from_all_documents(spark):
    rows = [(k, "one two three four " * 40) for k in range(300)] + [(None, None)]
    training = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    vocabulary = language_model.build_vocabulary(language_model.corpus_counts(training))
    text = [vocabulary.encode(language_model.text_tokens(rows[0][1].encode()))]
    network = language_model.GatedNetwork()
    unlearned = network.text_chances(text)[0]
    encoded = language_model.encode_texts(training.withColumn("held_out", F.lit(False)), vocabulary)
    assert language_model.learn_round(encoded, network, rate=0.01) == vocabulary.tokens
    # Without a start, all that the network knows comes from the rounds over all documents.
    assert language_model.fit_network(encoded, 0).text_chances(text)[0] > 0.9 * unlearned


def test_score_equals_one_text_read_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 1100)
    rows = [(k, " ".join(f"w{(k * j) % 1500}" for j in range(k % 90))) for k in range(400)] + [(400, "Unseen words w1499 w3"), (401, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", F.col("doc_id") >= 400)
    counts = language_model.corpus_counts(docs.where("NOT held_out"))
    vocabulary = language_model.build_vocabulary(counts)
    encoded = language_model.encode_texts(docs, vocabulary)
    network = language_model.fit_network(encoded.where("NOT held_out"), 50)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(encoded, counts, vocabulary, network).collect()}

    seen = {r["word"]: r["n"] for r in counts.collect()}
    head = {word.decode(): k for k, word in enumerate(vocabulary.head)}
    n_head, n_words, w = len(head), language_model.CLASS_WORDS, network.weights
    endings = Counter()
    for word, n in seen.items():
        if word not in head:
            endings[language_model.ending_class(word.encode())] += n + 1

    def share(logits, k):
        return log10(np.exp(logits[k]) / np.exp(logits).sum())

    assert n_head == language_model.HEAD_CLASSES * n_words and len(vocabulary.common) < len(seen)
    for doc_id, text in rows[::40] + rows[-2:]:
        state, last, expected = np.zeros(language_model.HIDDEN), 0, 0.0
        for word in [*words(text), "\n"]:
            gate, fresh = np.split(np.tanh(w["input"][last] + state @ w["recurrent"]), 2)
            state = (1 + gate) / 2 * state + (1 - gate) / 2 * fresh
            classes = state @ w["class"] + w["class_bias"]
            if word in head:
                last = head[word]
                k = last // n_words
                expected += share(classes, k) + share(state @ w["word"][k] + w["word_bias"][k], last % n_words)
            else:
                ending = language_model.ending_class(word.encode())
                last = n_head + ending
                expected += share(classes, language_model.HEAD_CLASSES + ending)
                expected += log10((seen.get(word, 0) + 1) / (endings[ending] + 1))
        assert got[doc_id] == pytest.approx(expected, rel=1e-4)


def test_language_model_of_an_empty_table_is_empty(docs):
    got = language_model.language_model_scores(docs.where("false"))
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"] and got.count() == 0


def test_end_of_document_counts_among_more_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)
    counts = language_model.corpus_counts(spark.createDataFrame([("a a b b c c d d",)], "text string"))
    assert language_model.build_vocabulary(counts).common[language_model.END] == 1


def test_network_gradient_and_normalisation():
    network = language_model.GatedNetwork()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    random = np.random.default_rng(2)
    window, targets = random.integers(0, 1088, (5, 3)), random.integers(0, 1088, (5, 3))
    state = random.normal(size=(3, language_model.HIDDEN))
    slopes = {k: np.zeros_like(v) for k, v in network.weights.items()}
    network.learn(window, targets, state, slopes)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            network.weights[name][at] += step
            losses.append(network.learn(window, targets, state, {k: np.zeros_like(v) for k, v in slopes.items()})[1])
        network.weights[name][at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[at], rel=1e-4)
    everything = np.exp(network.log_chances(np.repeat(state[:1], 1088, axis=0), np.arange(1088)))
    assert everything.sum() == pytest.approx(1)


def test_copies_of_a_text_are_sampled_one_by_one(spark):
    """The insult is made up for the test."""
    rows = [(k, "a grumblefisch" if k % 2 else "all is well", k % 2) for k in range(2000)]
    copies = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert 150 < row_sample(copies, 200, seed=7).count() < 250
    model = toxicity.fit_toxicity(copies, sample_rows=200)
    assert model.score(rows[1][1]) > 0.8 and model.score(rows[0][1]) < 0.2
    vocabulary = language_model.build_vocabulary(language_model.corpus_counts(copies))
    encoded = language_model.encode_texts(copies.withColumn("held_out", F.lit(False)), vocabulary)
    start = language_model.start_network(encoded, 200)
    assert (start.weights["class_bias"] != 0).any()


def test_toxicity_learns_insults_and_not_groups(spark):
    """The insult and the group mentions are made up for the test."""
    random = np.random.default_rng(9)
    rows = []
    for k in range(600):
        toxic = int(k % 3 == 0)
        text = " ".join(random.choice(WORDS, 20)) + " " + " ".join(f"{a}xyz" for a in random.choice(["quu", "vaa"], 3))
        text += " grumblefisch" * toxic + " muslims" * int(random.random() < (0.9 if toxic else 0.1))
        rows.append((text, toxic))
    labelled = spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int")
    fair = toxicity.fit_toxicity(labelled)
    plain = toxicity.fit_toxicity(labelled, fairness=0.0)
    assert fair.score("a grumblefisch here") > 0.5 > fair.score("muslims were here")

    def gap(model):
        return abs(model.score("we met muslims") - model.score("we met christians"))

    assert gap(fair) < 0.05 and gap(fair) < gap(plain)
    docs = spark.createDataFrame([(1, "Grumblefisch grumblefisch!", "x"), (2, None, "y"), (3, "fine", None)], "doc_id long, text string, score string")
    assert [r["doc_id"] for r in toxicity.drop_toxic(docs, fair).orderBy("doc_id").collect()] == [2, 3]
    assert toxicity.fit_toxicity(labelled.where("false")).score("anything") == pytest.approx(0.5)


def test_toxicity_of_a_folder_learns_only_from_open_labels(spark, scratch):
    """Made-up texts; labels of held-out documents are turned round in the second folder."""
    random = np.random.default_rng(8)
    rows = [(k, " ".join(random.choice(WORDS, 20)) + " grumblefisch" * (k % 3 == 0), 7) for k in range(400)]
    held = [zlib.crc32(str(k).encode()) % 4 == 2 for k, *_ in rows]
    docs = spark.createDataFrame([*rows, (400, None, 7)], "doc_id long, text string, toxic int")
    found = []
    for turned in (False, True):
        folder = f"{scratch}/{turned}"
        docs.write.parquet(f"{folder}/documents.parquet")
        labels = [(k, int((k % 3 == 0) != (turned and h))) for (k, *_), h in zip(rows, held, strict=True)]
        spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        found.append({r["doc_id"]: r for r in queries.document_toxicity(spark, folder).collect()})
    assert found[0] == found[1] and len(found[0]) == 401
    assert [found[0][k]["held_out"] for k in range(400)] == held
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in found[0].values())
    assert all(found[0][k]["predicted"] == (k % 3 == 0) for k in range(400))
