"""Column expressions for words, white space, paths and labels.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these six ASCII separators:
# space, tab, line feed, vertical tab, form feed and carriage return.
# Everything else, no-break space included, belongs to a word.
WORD_SEPARATORS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# The Unicode White_Space property, as a regular-expression class (Java syntax).
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"
# The same set as Python characters, for the few Python helpers.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def words(text: Column) -> Column:
    """Array of the words of `text`, in order; null for null text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def distinct_words(text: Column) -> Column:
    return F.array_distinct(words(text))


def has_visible_text(text: Column) -> Column:
    """True when `text` is not null and holds a character that is not white space."""
    return F.coalesce(text.rlike(f"[^{WHITE_SPACE_CLASS}]"), F.lit(False))


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def source_label(path: Column, chunk_index: Column) -> Column:
    """Citation label of a chunk: '<file name>-<chunk index>'."""
    return F.concat(file_name(path), F.lit("-"), chunk_index.cast("string"))


def relative_path(path: Column, root: str) -> Column:
    """`path` with the prefix `root` (and the '/' after it) removed.

    Rows whose path does not start with `root` give null.
    """
    prefix = root.rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(prefix)), path.substr(len(prefix) + 1, 1 << 30))


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (Hadoop GlobFilter syntax) to an anchored regex.

    `*` matches any run of characters, `?` one character, `[...]` a class
    (`[!...]` or `[^...]` negated), `{a,b}` alternatives and `\\` escapes the
    next character. Matching is case-sensitive, as in the file scan.
    """
    out = []
    i, n, depth = 0, len(glob), 0
    while i < n:
        c = glob[i]
        if c == "\\" and i + 1 < n:
            out.append(re.escape(glob[i + 1]))
            i += 2
            continue
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j + 1
                continue
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def hidden_path(rel_path: Column) -> Column:
    """True when the file name or any folder on the relative path starts with '_' or '.'."""
    return rel_path.rlike(r"(^|/)[_.]")
