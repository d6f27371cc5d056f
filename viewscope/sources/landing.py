"""Reading the landed tables.

Every landing is a Parquet table named after what it holds, inside one
data folder: ``<data_dir>/<name>.parquet``.  Callers select columns early
so that only those are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STREAM_SNAPSHOTS = "stream_snapshots"
STREAM_PAGES = "stream_pages"
STREAM_CSV = "stream_csv"
GAME_DIM = "game_dim"
GAME_CATALOG = "game_catalog"
GAME_PAGES = "game_pages"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat landing: one row per broadcast per poll."""
    return read_table(spark, data_dir, STREAM_SNAPSHOTS)


def stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed streams-endpoint responses, one row per requested page."""
    return read_table(spark, data_dir, STREAM_PAGES)


def stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract CSV landing with every field as text."""
    return read_table(spark, data_dir, STREAM_CSV)


def game_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing games dimension as landed."""
    return read_table(spark, data_dir, GAME_DIM)


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known game, as the games endpoint lists them."""
    return read_table(spark, data_dir, GAME_CATALOG)


def game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed games-endpoint responses, one row per lookup request."""
    return read_table(spark, data_dir, GAME_PAGES)


def stream_source(data_dir: str, name: str) -> str:
    """A location a file stream can follow for a landed table.

    A file stream lists a folder or a glob; the glob covers a table landed
    as one file as well as a folder of files.
    """
    return f"{table_path(data_dir, name)}*"
