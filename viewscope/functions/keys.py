"""Join-key and name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_GAME = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(key, nan_is_null: bool = True) -> Column:
    """Clean game key text: one trailing '.0' removed; '' and null give null.

    Keys that went through a float column come back as '9100009.0', and a
    missing one as 'nan'; where keys never did, pass ``nan_is_null=False``
    to keep that text.  Everything else passes through unchanged, spaces kept.
    """
    stripped = F.regexp_replace(_col(key).cast("string"), r"\.0\z", "")
    return F.when(~stripped.isin("", "nan") if nan_is_null else stripped != "", stripped)


def name_or_unknown(name) -> Column:
    """A name, with null or '' read as 'Unknown'."""
    return F.coalesce(F.nullif(_col(name), F.lit("")), F.lit(UNKNOWN_GAME))


def non_empty(text) -> Column:
    """True when text is neither null nor ''."""
    return F.coalesce(F.length(_col(text)) > 0, F.lit(False))


def blank_to_null(text) -> Column:
    """Only the empty string becomes null; 'None', 'NA' and spaces stay text."""
    return F.nullif(_col(text), F.lit(""))
