"""Column expressions for file names, document ids and tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tabs,
# no-break and ideographic spaces stay inside tokens.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    """Files whose names start with '.' or '_' are not read (markers, temp files)."""
    return name.startswith(".") | name.startswith("_")


def document_id(name: Column) -> Column:
    """The file name up to its last '.', or the whole name when it has none."""
    ext = F.substring_index(name, ".", -1)
    stem = F.substring(name, F.lit(1), F.length(name) - F.length(ext) - F.lit(1))
    return F.when(F.instr(name, ".") > 0, stem).otherwise(name)


def tokenize(text: Column) -> Column:
    """Array of the tokens of a line; empty for null, empty or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob ('*', '?', '[...]', '{a,b}') to an anchored regex.

    Matching is case-sensitive and a wildcard never crosses a '/'.
    """
    out, i, n = ["^"], 0, len(glob)
    depth = 0
    while i < n:
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append("\\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def float32(col: Column) -> Column:
    """Round a number to the nearest 32-bit float (kept as FLOAT)."""
    return col.cast("float")
