"""Inputs shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators import games as g
from viewscope.operators.calendar import timed_rows
from viewscope.sources import landing
from viewscope.sources.tables import open_table


def dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games dimension as one ``(game_id, game_name)`` row per clean key."""
    return g.clean_games(landing.game_dim(spark, data_dir))


def catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games catalog as one ``(game_id, game_name)`` row per clean key."""
    return g.clean_games(landing.game_catalog(spark, data_dir))


def named_broadcasts(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                     table_path: str | None = None) -> DataFrame:
    """Broadcast rows with clean game keys and a game name for every row.

    Rows keep their own names when the landing has any; otherwise names
    come from the games dimension.  With ``table_path`` the rows are those
    of a stored table, which are named already.
    """
    wanted = ["game_id", "game_name", "viewer_count"] + [c for c in (columns or [])
                                                        if c not in ("game_id", "game_name", "viewer_count")]
    if table_path:
        return open_table(spark, table_path).select(*wanted)
    facts = g.with_clean_game_id(landing.stream_snapshots(spark, data_dir).select(*wanted))
    return g.assign_game_names(facts, dimension_names(spark, data_dir))


def stored_starts(table: DataFrame) -> DataFrame:
    """Rows of a processed table whose start is known, with UTC hour, day_no and weekday."""
    return (table.where(F.col("started_at").isNotNull())
                 .select("viewer_count", "hour_of_day", vf.day_no_of("weekday").alias("day_no"), "weekday"))


def timed_broadcasts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Broadcast rows of the landing or a stored table whose start is known, with UTC hour, day_no and weekday."""
    if table_path:
        return stored_starts(open_table(spark, table_path))
    rows = landing.stream_snapshots(spark, data_dir).select("started_at", "viewer_count")
    return timed_rows(rows)
