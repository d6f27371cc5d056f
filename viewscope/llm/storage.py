"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewscope.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared work folder and return it as read from there.

    Later steps then start from files that outlive any executor, and the
    planner knows the table's size.  The folder may be deleted once the
    results made from it are written.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
