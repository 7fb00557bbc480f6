"""Questions, contexts and prompts.

- `question_table`: the question relation with stable ids and a validity flag.
- `assemble_context`: one context block per question, each hit on its own
  line and labelled with the source to cite, `[<file name>-<chunk index>]`.
- `render_prompt`: fills `{context}` and `{question}` into a template in one
  pass, so text inside a question is never substituted again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import has_visible_text, source_label

DEFAULT_TEMPLATE = """Passages, each behind its bracketed label:
{context}

Question: {question}

Use nothing but these passages. Put the label of a passage, brackets included, behind each
statement that rests on it. When no passage holds an answer, reply: not found.
"""


def question_table(
    spark: SparkSession,
    source: DataFrame | Sequence[str | None],
    id_col: str = "question_id",
    text_col: str = "question",
) -> DataFrame:
    """question_id, question (as stored) and valid, from a table or a list.

    From a table, the id is its key column `id_col`. From a list, it is the
    0-based position. `valid` is true when the question holds a character
    that is not Unicode white space.
    """
    if isinstance(source, DataFrame):
        df = source.select(F.col(id_col).cast("bigint").alias("question_id"), F.col(text_col).alias("question"))
    else:
        df = spark.createDataFrame(
            [(i, q) for i, q in enumerate(source)], "question_id bigint, question string"
        )
    return df.withColumn("valid", has_visible_text(F.col("question")))


def assemble_context(questions: DataFrame, hits: DataFrame, id_col: str = "question_id") -> DataFrame:
    """Adds `context` and `labels` to every question row.

    A hit's label is the file name of its smallest source plus '-' plus that
    source's chunk index; lines are joined by a line feed in rank order. A
    question without hits gets an empty context and no labels.
    """
    first = F.col("sources")[0]
    lines = hits.select(
        id_col,
        F.struct(
            F.col("rank").alias("rank"),
            source_label(first["path"], first["chunk_index"]).alias("label"),
            F.col("chunked_text").alias("text"),
        ).alias("hit"),
    )
    grouped = lines.groupBy(id_col).agg(F.sort_array(F.collect_list("hit")).alias("_hits"))
    ctx = grouped.select(
        id_col,
        F.array_join(
            F.transform("_hits", lambda h: F.concat(F.lit("["), h["label"], F.lit("] "), h["text"])), "\n"
        ).alias("context"),
        F.transform("_hits", lambda h: h["label"]).alias("labels"),
    )
    return questions.join(ctx, id_col, "left").select(
        *questions.columns,
        F.coalesce("context", F.lit("")).alias("context"),
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
    )


_PLACEHOLDER = re.compile(r"\{(context|question)\}")


def prompt_column(template: str = DEFAULT_TEMPLATE, context_col: str = "context", question_col: str = "question"):
    """Column: the template with its placeholders replaced, in one pass.

    The template is split on the driver into literal text and placeholders, so
    the prompt is one `concat`; a null question gives a null prompt.
    """
    parts = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.col(context_col if m.group(1) == "context" else question_col))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    if "{question}" not in template:
        return F.when(F.col(question_col).isNotNull(), F.concat(*parts) if parts else F.lit(""))
    return F.concat(*parts)


def render_prompt(df: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Adds `prompt` from `context` and `question`."""
    return df.withColumn("prompt", prompt_column(template))
