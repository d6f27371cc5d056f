"""Running a streaming query over whatever has landed, then stopping.

Progress lives in a checkpoint folder, so a stopped or failed run
resumes where it left off; sinks are idempotent per micro-batch, so a
batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a landing folder (or a glob of files).

    The schema is taken from the files already there, since a file
    stream needs it declared up front.
    """
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything that has landed in micro-batches, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
