"""Tables that only ever grow, kept as one folder per batch.

A batch is written once, to a folder of its own, and never touches the rows
of others.  Writing a batch again replaces only that folder, so a crash or a
replay loses and repeats nothing, and the work follows the batch's size.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(rows: DataFrame, target: str, batch: int | str) -> None:
    """Write one batch of rows, replacing what an earlier attempt left of it."""
    rows.write.mode("overwrite").parquet(f"{target}/batch={batch}")


def read_batches(spark: SparkSession, target: str, schema: str | T.StructType) -> DataFrame:
    """The rows of all batches; none if no batch has been written yet."""
    schema = spark.createDataFrame([], schema).schema
    try:
        return spark.read.schema(schema).parquet(f"{target}/batch=*")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
