"""Running totals over an order that no single task could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def store_in_order(df: DataFrame, order: list[Column], path: str, parts: int | None = None) -> DataFrame:
    """Write rows in ranges of ``order``, numbered by ``part``; return them as stored.

    Every task gets one range; Spark chooses how many unless ``parts`` is given.
    ``order`` must tell all rows apart.
    """
    ranges = (df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)).withColumn("part", F.spark_partition_id())
    ranges.write.parquet(path)
    return df.sparkSession.read.schema(ranges.schema).parquet(path)


def running_totals(stored: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``position`` from 1 and ``running``, the total of ``value`` up to each row, over all parts.

    A first pass adds up each part; that is one row per part, and their running
    totals are what the rows of the next part start from.  The second pass
    orders each part on its own.  Also returns ``all``, the total of all rows.
    """
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
                          F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("_sum"), F.sum("sum").over(Window.partitionBy()).alias("all"))
    within = Window.partitionBy("part").orderBy(*order)
    up_to = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored.join(starts, "part").select(
        *[c for c in stored.columns if c != "part"], (F.col("_n") + F.row_number().over(within)).alias("position"),
        (F.col("_sum") + F.sum(value).over(up_to)).alias("running"), "all")
