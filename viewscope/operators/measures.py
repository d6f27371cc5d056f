"""Shared aggregate building blocks.

Reports group broadcast rows by a key and compute the same base
measures; ranked outputs carry a ``rank`` column so that their order
survives any later shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def base_measures(viewers: str = "viewer_count", with_min: bool = False) -> list[Column]:
    """stream_count counts rows (null audiences included); the rest skip nulls."""
    measures = [
        F.count(F.lit(1)).alias("stream_count"),
        F.avg(viewers).alias("avg_viewers"),
        F.sum(viewers).alias("total_viewers"),
        F.max(viewers).alias("max_viewers"),
    ]
    if with_min:
        measures.append(F.min(viewers).alias("min_viewers"))
    return measures


def top_k(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 in ``rank_col``.

    The limit runs first (a distributed top-k), so the numbering window
    only ever sees ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= n))

