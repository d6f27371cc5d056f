"""The fixed split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(doc_id: Column, folds: int = 4) -> Column:
    """True for the one of ``folds`` equal parts of the documents that no model may learn from.

    The split is by CRC-32 of the id's decimal text, so it is the same in
    every run.  A null id counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 2, F.lit(True))


def bounded_share(doc_id: Column, rows: int, total: int) -> Column:
    """True for about ``rows`` of ``total`` documents, chosen by a hash of the id."""
    if total <= rows:
        return F.lit(True)
    return F.pmod(F.xxhash64(doc_id.cast("string")), F.lit(1_000_000)) < int(1_000_000 * rows / total)
