"""Conversations from reply trees: one formatted text per chosen root-to-leaf path.

Messages name the message they reply to. Self-joins double the reach of every
message's link to an earlier one, so a thread of n replies takes log2(n)
rounds, and carry the branch's score along. Branches are ranked by score, and
only the chosen ones are spelled out.

A formatted turn is `<|turn|>ROLE<|text|>TEXT<|end|>`. Inside roles and texts
a backslash becomes two, and `<|` becomes `<\\|`, so no mark can occur in them
and `parse_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make every control mark in a text harmless; null counts as empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def threads(conversations: DataFrame) -> DataFrame:
    """Turns of plain conversations as messages that each reply to the turn before.

    Takes `conv_id`, `turn`, `role`, `text`. Turns with equal or no number are
    ordered by role and text, and repeated rows stay separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("n"))
    parent = F.when(F.col("n") > 1, F.col("n") - 1).alias("parent_id")
    return numbered.select(
        F.col("conv_id").alias("tree_id"), F.col("n").alias("message_id"), parent, "role", "text", F.lit(0.0).alias("score")
    )


def _climb(rows: DataFrame, links: DataFrame, at: str) -> DataFrame:
    """Join rows that stand at a message with that message's link to an earlier one."""
    links = links.toDF(*[f"up_{c}" for c in links.columns])
    return rows.join(links, F.col("tree_id").eqNullSafe(F.col("up_tree_id")) & (F.col(at) == F.col("up_message_id")))


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best `branches` root-to-leaf paths of each tree, or all of them.

    Takes `tree_id`, `message_id`, `parent_id`, `role`, `text`, `score`. Gives
    per chosen path: `tree_id`, `leaf_id`, `rank` (1 is the highest sum of
    scores; ties go to the smaller leaf), `score`, `n_turns`, `formatted`, and
    `loss_spans`, the places of assistant texts in `formatted` as `start` and
    `length` in characters.

    A message without a parent, or whose parent is not in the table, is a
    root. Null scores count as 0. Of rows that repeat a `message_id` within a
    tree one is used, and rows without an id are ignored. Messages that reply
    to each other in a circle have no root and give no path.
    """
    content = F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = messages.where("message_id is not null").groupBy("tree_id", "message_id").agg(F.min(content).alias("m"))
    known = saved(known.select("tree_id", "message_id", "m.*"), "messages")

    # Parents that are in the table, once for each tree.
    parents = known.select(F.col("tree_id").alias("up_tree_id"), F.col("message_id").alias("above"))
    same = F.col("tree_id").eqNullSafe(F.col("up_tree_id")) & (F.col("parent_id") == F.col("above"))
    reach = saved(known.join(parents, same, "left").select("tree_id", "message_id", "above", "score"), "reach")
    answered = reach.where("above is not null").select(F.col("tree_id").alias("up_tree_id"), "above").distinct()
    same = F.col("tree_id").eqNullSafe(F.col("up_tree_id")) & (F.col("message_id") == F.col("above"))
    leaves = known.select("tree_id", "message_id").join(answered, same, "left_anti")

    # steps[k] leads from a message to the one 2**k replies before it.
    steps, most = [], max(known.count(), 1).bit_length()
    while len(steps) <= most:
        links = reach.where("above is not null").select("tree_id", "message_id", "above")
        if links.isEmpty():
            break
        steps.append(links)
        done = reach.where("above is null")
        moved = _climb(reach.where("above is not null"), reach, "above")
        moved = moved.select("tree_id", "message_id", F.col("up_above").alias("above"), F.expr("score + up_score as score"))
        reach = saved(done.union(moved), "reach")

    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    totals = reach.where("above is null").drop("above").withColumnRenamed("tree_id", "t").withColumnRenamed("message_id", "m")
    ranked = leaves.join(totals, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")))
    ranked = ranked.select("tree_id", F.col("message_id").alias("leaf_id"), "score", F.row_number().over(order).alias("rank"))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)

    path = ranked.select("*", F.col("leaf_id").alias("at"), F.lit(0).cast("long").alias("back"))
    for k, links in enumerate(steps):
        earlier = _climb(path, links, "at")
        earlier = earlier.select(*ranked.columns, F.col("up_above").alias("at"), (F.col("back") + 2**k).alias("back"))
        path = saved(path.union(earlier), "paths")

    turn = F.concat(F.lit(TURN), escape(F.col("up_role")), F.lit(TEXT))
    turns = _climb(path, known.select("tree_id", "message_id", "role", "text"), "at")
    turns = turns.select(*ranked.columns, "back", turn.alias("head"), escape(F.col("up_text")).alias("body"), "up_role")
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("back"))
    length = F.char_length("head") + F.char_length("body") + len(END)
    start = F.sum(length).over(before) - F.char_length("body") - len(END)
    span = F.when(F.col("up_role") == "assistant", F.struct(start.alias("start"), F.char_length("body").alias("length")))
    piece = F.struct((-F.col("back")).alias("place"), F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span"))
    pieces = turns.select(*ranked.columns, piece.alias("piece")).groupBy(*ranked.columns)
    pieces = pieces.agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return pieces.select(
        "tree_id",
        "leaf_id",
        "rank",
        "score",
        F.size("pieces").cast("long").alias("n_turns"),
        F.array_join("pieces.turn", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of `role` and `text`."""
    turns = F.split(formatted, r"<\|end\|>")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def parts(turn: Column) -> Column:
        role, text = F.substring_index(turn, TEXT, 1), F.substring_index(turn, TEXT, -1)
        return F.struct(unescape(F.substring(role, len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parts)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, s["length"]))), ""
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what can be read back from the formatted texts.

    Per conversation: `conv_id`, `n_turns`, `turns_sha256` over role and text
    of each turn with a line end after each, `loss_chars` and `loss_sha256` of
    the text under the loss mask, and `formatted_chars`.
    """
    done = format_reply_trees(threads(conversations))
    turns = parse_turns(F.col("formatted")).alias("turns")
    done = done.select("tree_id", turns, loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
