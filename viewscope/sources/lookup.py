"""A table laid out so that a filter on any one of several columns reads a small part of it.

Sorting by one column scatters the others.  Here each column is cut into ranges
with about equally many rows, and the bits of the range numbers take turns in
one number.  Rows near each other in its order are near each other in every
column, so each file and row group holds a narrow range of each, which Parquet
statistics let a scan skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4
SAMPLE_ROWS = 20_000


def range_bounds(df: DataFrame, columns: list[str], bits: int = BITS, sample_rows: int = SAMPLE_ROWS) -> dict[str, list]:
    """``2^bits - 1`` values of each column that cut its rows into about equal parts.

    They come from a bounded sample and decide only where rows are stored.
    """
    total = df.count()
    sample = df.select(*columns).sample(min(1.0, 1.1 * sample_rows / max(total, 1)), seed=0).limit(sample_rows).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        bounds[c] = [values[len(values) * i >> bits] for i in range(1, 1 << bits)] if values else []
    return bounds


def interleaved(bounds: dict[str, list], bits: int = BITS) -> Column:
    """The position of a row on the curve through all columns."""
    position = F.lit(0).cast("long")
    for i, (column, cuts) in enumerate(bounds.items()):
        number = F.lit(0)
        for cut in cuts:
            number = number + F.coalesce(F.col(column) >= F.lit(cut), F.lit(False)).cast("int")
        for bit in range(bits):
            taken = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
            position = position + F.shiftleft(taken, bit * len(bounds) + i)
    return position


def write_for_lookups(df: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Store ``df`` for lookups by any of ``columns``.

    ``files`` is how many files to aim for; by default Spark's number of
    shuffle partitions.  Equal positions are told apart by a hash of the row, so a
    value that many rows have spreads over many files.
    """
    laid_out = df.withColumn("_position", interleaved(range_bounds(df, columns)))
    order = ["_position", F.xxhash64(*df.columns)]
    laid_out = laid_out.repartitionByRange(files, *order) if files else laid_out.repartitionByRange(*order)
    laid_out.sortWithinPartitions("_position", *columns).drop("_position").write.mode("errorifexists").parquet(path)
