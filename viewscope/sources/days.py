"""Tables that are kept up to date day by day.

New rows are merged into the days they belong to, and no other day is read.
The merged days go to a folder of their own, and a log entry written last says
which days to take from there.  So readers always find whole days, a failed
update leaves the table as it was, and an update that is tried again after it
succeeded changes nothing.  Folders whose days have all been written anew since
are no longer read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewscope import functions as vf
from viewscope.sources.tables import by_partition_ranges

LOG_SCHEMA = "number long, name string, path string, days array<string>"


def _log(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/_log")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_days(spark: SparkSession, target: str) -> dict[str, str]:
    """Each day of the table with the folder that holds it: one small row per day."""
    rows = _log(spark, target).select("number", "path", F.explode("days").alias("day"))
    return {r["day"]: r["path"] for r in rows.groupBy("day").agg(F.max_by("path", "number").alias("path")).collect()}


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _schema(spark: SparkSession, schema: str, summarise: Callable | None) -> T.StructType:
    rows = spark.createDataFrame([], schema)
    return (summarise(rows) if summarise else rows).schema


def read_days(spark: SparkSession, target: str, schema: str, summarise: Callable | None = None) -> DataFrame:
    """The table's rows, or its summaries if it was updated with ``summarise``."""
    kind = "summaries" if summarise else "rows"
    folders = [f"{path}/{kind}/day={day}" for day, path in sorted(current_days(spark, target).items())]
    return _read(spark, folders, _schema(spark, schema, summarise))


def update_days(rows: DataFrame, target: str, schema: str, at: str, combine: Callable[[DataFrame], DataFrame],
                summarise: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None) -> list[str]:
    """Merge rows into the days of their ``at`` time; return those days.

    ``combine`` turns old and new rows of a day into what is kept.
    ``summarise`` gives the results to store beside them; neither may need rows
    of other days, and both keep a time column that names the day (``at``, or
    the first column of a summary).  An update with the ``name`` of an earlier
    one is passed over.
    """
    spark = rows.sparkSession
    done = _log(spark, target).agg(F.max("number"), F.bool_or(F.col("name") == F.lit(name))).first()
    if done[1]:
        return []
    day = lambda c: F.coalesce(vf.utc_date(c).cast("string"), F.lit("none"))
    rows = rows.persist()
    try:
        days = sorted(r["day"] for r in rows.select(day(at).alias("day")).distinct().collect())
        if not days:
            return []
        known = current_days(spark, target)
        kept = _read(spark, [f"{known[d]}/rows/day={d}" for d in days if d in known], _schema(spark, schema, None))
        path = f"{target}/update-{uuid.uuid4().hex[:16]}"
        merged = combine(kept.unionByName(rows.select(*kept.columns))).withColumn("day", day(at))
        by_partition_ranges(merged, ["day"]).write.partitionBy("day").parquet(f"{path}/rows")
        if summarise:
            stored = _read(spark, [f"{path}/rows/day={d}" for d in days], kept.schema)
            results = summarise(stored)
            by_partition_ranges(results.withColumn("day", day(results.columns[0])), ["day"]).write.partitionBy("day").parquet(
                f"{path}/summaries")
    finally:
        rows.unpersist()
    entry = spark.createDataFrame([((done[0] or 0) + 1, name, path, days)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{target}/_log")
    return days
