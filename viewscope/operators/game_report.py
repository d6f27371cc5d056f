"""Audience by game: per-name measures, the ranked top list and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.measures import base_measures, top_k


def known_games(named: DataFrame) -> DataFrame:
    """Rows whose game name is not the 'Unknown' placeholder (case-sensitive)."""
    return named.where(F.col("game_name") != vf.UNKNOWN_GAME)


def game_stats(named: DataFrame) -> DataFrame:
    """Base measures per exact game name, 'Unknown' left out.

    Names, not keys, are the unit: different ids sharing a name merge.
    """
    return known_games(named).groupBy("game_name").agg(*base_measures())


def qualified_games(stats: DataFrame, min_streams: int = 5) -> DataFrame:
    """Games with at least ``min_streams`` broadcast rows."""
    return stats.where(F.col("stream_count") >= min_streams)


def top_games(stats: DataFrame, min_streams: int = 5, n: int = 15) -> DataFrame:
    """The ``n`` qualified games with the highest average audience.

    Nulls sort last and ties go to the smaller name; ``rank`` runs from 1.
    """
    order = [F.desc_nulls_last("avg_viewers"), F.asc("game_name")]
    ranked = top_k(qualified_games(stats, min_streams), order, n)
    return ranked.select(
        "rank", "game_name", "stream_count", "avg_viewers", "total_viewers", "max_viewers")


def top_games_by_avg(top: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ranked games: rank, name, average and count."""
    return top.where(F.col("rank") <= n).select("rank", "game_name", "avg_viewers", "stream_count")


def top_games_by_total(top: DataFrame, n: int = 10) -> DataFrame:
    """The ranked games re-ranked by total audience; no other game takes part."""
    order = [F.desc_nulls_last("total_viewers"), F.asc("rank")]
    ranked = top_k(top, order, n, rank_col="total_rank")
    return ranked.select("total_rank", "game_name", "total_viewers", F.col("rank").alias("avg_rank"))


def top_games_summary(top: DataFrame) -> DataFrame:
    """One row over the ranked games: counts, totals, mean of averages, leader.

    The mean weighs every game once, not by its rows.  With no ranked
    games the counts are 0 and the rest null.
    """
    return top.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("stream_count"), F.lit(0)).cast("long").alias("total_streams"),
        F.coalesce(F.sum("total_viewers"), F.lit(0)).cast("long").alias("total_viewers"),
        F.avg("avg_viewers").alias("mean_avg_viewers"),
        F.min_by("game_name", "rank").alias("leading_game"),
        F.min_by("avg_viewers", "rank").alias("leading_avg"),
    )


def popularity_points(top: DataFrame, labelled: int = 5) -> DataFrame:
    """Chart points for the ranked games: bubble size is total / 1000; top ones labelled."""
    return top.select(
        "rank", "game_name", "stream_count", "avg_viewers", "total_viewers",
        (F.col("total_viewers") / F.lit(1000.0)).alias("bubble_size"),
        F.when(F.col("rank") <= labelled, F.col("game_name")).alias("label"),
    )
