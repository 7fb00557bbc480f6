"""Find and remove passages of benchmark items in training documents.

Texts are compared as words in ASCII lower case. An item's windows are its runs
of 10 consecutive words; a shorter item is one window. A document word inside
any occurrence of a window is hit.

Scanning every window of every document would be the main cost, so documents
are first cut into consecutive runs of half a window. Any occurrence of a
window holds one such run whole, so a lookup of each run in a hash set of the
items' runs finds every document that can be hit. Only those are scanned window
by window, and windows are compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import ascii_lower, saved

WINDOW_WORDS = 10
# Runs sent to every task as a hash set (some 50 bytes each); more are joined by a shuffle.
BROADCAST_RUNS = 2_000_000
_NOT_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def word_line(text: Column) -> Column:
    """The words of a text in ASCII lower case, each followed by one space; null has no words."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), f"[{_NOT_WORD}]+", " ")
    return F.ltrim(F.concat(spaced, F.when(F.endswith(spaced, F.lit(" ")), "").otherwise(" ")))


def count_words(text: Column) -> Column:
    """Number of words of a text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")


def line_words(line: Column) -> Column:
    """The words of a word line as an array."""
    return F.filter(F.split(line, " "), lambda w: w != "")


def windows(words: Column, size: Column | int) -> Column:
    """All runs of `size` consecutive words, each as one string; none if there are fewer words."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.array_join(F.slice(words, i, size), " "))


def _placed_windows(words: Column, size: int) -> Column:
    """All windows of a size with the places of their first and last word."""
    return F.transform(
        windows(words, size), lambda w, i: F.struct(i.alias("first"), (i + size - 1).alias("last"), w.alias("window"))
    )


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: `window`, its `size` in words, and `items`, the ids of items that hold it."""
    words = benchmark.select("item_id", line_words(word_line(F.col("text"))).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window_words))
    found = words.select("item_id", size.alias("size"), F.explode(windows(F.col("words"), size)).alias("window"))
    return found.groupBy("window", "size").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _suspects(docs: DataFrame, known: DataFrame, sizes: list[int]) -> DataFrame:
    """Distinct texts that share a run of half a window with an item: `key`, `text`."""
    run_sizes = sorted({(size + 1) // 2 for size in sizes})
    half = F.floor((F.col("size") + 1) / 2).cast("int")
    runs = known.select(F.explode(windows(F.split("window", " "), half)).alias("run"))
    runs = saved(runs.select(F.xxhash64("run").alias("run")).distinct(), "benchmark-runs")
    runs = F.broadcast(runs) if runs.count() <= BROADCAST_RUNS else runs
    line = docs.select("text", word_line(F.col("text")).alias("line"))
    # \G holds each match to the end of the last one, so the runs are consecutive.
    cut = F.concat(*[F.regexp_extract_all("line", F.lit(r"\G(?:[^ ]++ ){%d}" % n), F.lit(0)) for n in run_sizes])
    pieces = line.select("text", F.explode(cut).alias("run"))
    met = pieces.select("text", F.xxhash64(F.rtrim("run")).alias("run")).join(runs, "run", "left_semi")
    return met.groupBy(F.md5("text").alias("key")).agg(F.first("text").alias("text"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct document texts that hold a window of an item.

    Gives per text: `key` (its MD5), `ranges` (hit words as `first` and `last`
    place counted from 0, in order, not overlapping), `n_hit` and `items` (ids
    of the items found, as sorted strings). Repeated texts are scanned once.
    Null texts, and items without words, match nothing. Items may repeat; one
    without an id is found but not named.
    """
    known = saved(benchmark_windows(benchmark, window_words), "benchmark-windows")
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())
    suspects = saved(_suspects(docs, known, sizes or [window_words]), "suspect-texts")
    words = suspects.select("key", line_words(word_line(F.col("text"))).alias("words"))
    every = F.concat(*[_placed_windows(F.col("words"), size) for size in sizes or [window_words]])
    placed = words.select("key", F.inline(every))
    hits = saved(placed.join(known.select("window", "items"), "window").select("key", "first", "last", "items"), "hits")

    order = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("first") > reached, F.lit(True)), 1).otherwise(0)
    marked = hits.select("key", "first", "last", begins.alias("begins"))
    marked = marked.withColumn("run", F.sum("begins").over(order))
    runs = marked.groupBy("key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ranges = runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"),
        F.sum(F.col("last") - F.col("first") + 1).cast("long").alias("n_hit"),
    )
    items = hits.select("key", F.explode("items").alias("item")).distinct()
    items = items.groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = F.coalesce("items", F.array().cast("array<string>")).alias("items")
    return ranges.join(items, "key", "left").select("key", "ranges", "n_hit", found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any hit word, with all their columns."""
    found = saved(find_contamination(docs, benchmark, window_words).select("key"), "contaminated")
    return docs.join(found, F.md5(docs.text) == found.key, "left_anti")


def cut_ranges(text: Column, ranges: Column) -> Column:
    """A text without the words in `ranges` and what separates them from the next word."""
    pieces = F.regexp_extract_all(text, F.lit(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.when(F.regexp_like(text, F.lit(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")), 1).otherwise(0)
    keep = F.filter(pieces, lambda _, i: ~F.exists(ranges, lambda r: (i - lead >= r["first"]) & (i - lead <= r["last"])))
    return F.when(ranges.isNull(), text).otherwise(F.array_join(keep, ""))


def remove_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All documents with all their columns, the hit words cut out of `text`."""
    found = saved(find_contamination(docs, benchmark, window_words), "contaminated")
    joined = docs.join(found, F.md5(docs.text) == found.key, "left")
    text = cut_ranges(docs.text, found.ranges).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids), contaminated."""
    found = saved(find_contamination(docs, benchmark, window_words), "contaminated")
    counted = docs.select("doc_id", count_words(F.col("text")).alias("n_words"), F.md5("text").alias("key"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
