"""Typing of text fields that went through a CSV extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item of a Python list literal: single or double quotes,
# backslash escapes inside.  Possessive repetition runs as a loop, so long
# items and long lists need no stack.
LIST_ITEM = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
# A whole Python list literal of such items, '[]' included.
LIST_LITERAL = rf"^\[\s*+(?:{LIST_ITEM}\s*+(?:,\s*+{LIST_ITEM}\s*+)*+(?:,\s*+)?)?\]\z"
# Whole-number text, as a float column writes it too ('42' or '42.0').
WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text) -> Column:
    """'42' or '42.0' to the integer 42; any other text gives null."""
    text = _col(text)
    digits = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER), digits.try_cast("bigint"))


def bool_text(text) -> Column:
    """'True' or 'False' in any case to a boolean; other text gives null."""
    lowered = F.lower(_col(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


# Tokens of a quoted item's body: a hex escape, any other escape, or a run of plain text.
ESCAPE_TOKEN = r"\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\x[0-9a-fA-F]{2}|\\.|[^\\]+|\\"

# Single-character escapes of Python string literals and what they stand for.
SIMPLE_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\x07", "b": "\x08", "f": "\x0c", "v": "\x0b",
                  "0": "\x00", "\\": "\\", "'": "'", '"': '"'}


def _unescape(body: Column) -> Column:
    """Undo Python string escapes inside one quoted list item.

    The body is cut into escape sequences and plain runs; hex escapes
    become their character through its UTF-32 bytes, so everything stays
    in built-in functions.
    """
    def decode(token: Column) -> Column:
        hex_digits = token.substr(F.lit(3), F.lit(8))
        code_point = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
        result = F.when(token.rlike(r"^\\[uUx][0-9a-fA-F]+$"), code_point)
        for letter, value in SIMPLE_ESCAPES.items():
            result = result.when(token == F.lit("\\" + letter), F.lit(value))
        return result.otherwise(token)

    tokens = F.regexp_extract_all(body, F.lit(ESCAPE_TOKEN), 0)
    return F.array_join(F.transform(tokens, decode), "")


def python_list(text) -> Column:
    """A Python list literal of quoted strings to an array, in order.

    "['English', 'FPS']" and '["Let\\'s Play"]' give their items, '[]' an
    empty array, and any other text null.
    """
    text = _col(text)
    tokens = F.regexp_extract_all(text, F.lit(LIST_ITEM), 0)
    items = F.transform(tokens, lambda t: _unescape(t.substr(F.lit(2), F.length(t) - 2)))
    return F.when(text.rlike(LIST_LITERAL), items)
