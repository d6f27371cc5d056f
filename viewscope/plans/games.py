"""Game report jobs over the broadcast landing and the games dimension.

Every landed row counts (repeats are not removed).  A row's game name is
its own when the landing carries names, with null or '' read as
'Unknown'; rows named 'Unknown' are left out of these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.operators import game_report as gr
from viewscope.plans.common import named_broadcasts


def game_stats(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Base audience measures for every named game, before thresholds."""
    return gr.game_stats(named_broadcasts(spark, data_dir, table_path=table_path))


def qualified_games(spark: SparkSession, data_dir: str, min_streams: int = 5) -> DataFrame:
    """Games with at least ``min_streams`` broadcast rows."""
    return gr.qualified_games(game_stats(spark, data_dir), min_streams)


def top_games_report(spark: SparkSession, data_dir: str, min_streams: int = 5, n: int = 15,
                     table_path: str | None = None) -> DataFrame:
    """The ``n`` games with the highest average audience among qualified games.

    Reads the landing, or the stored table at ``table_path``.
    """
    return gr.top_games(game_stats(spark, data_dir, table_path), min_streams, n)


def top_games_by_avg(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` games of the top-games report."""
    return gr.top_games_by_avg(top_games_report(spark, data_dir), n)


def top_games_by_total(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top-games report re-ranked by total audience."""
    return gr.top_games_by_total(top_games_report(spark, data_dir), n)


def top_games_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over the top-games report."""
    return gr.top_games_summary(top_games_report(spark, data_dir))


def popularity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble-chart points for the top-games report."""
    return gr.popularity_points(top_games_report(spark, data_dir))
