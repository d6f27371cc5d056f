"""Broadcasts over time: one history of all landings, missed polls, and moves between games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import functions as vf

POLL_MINUTES = 15


def sightings(rows: DataFrame, source: str) -> DataFrame:
    """Raw broadcast rows of one landing in the form that :func:`merge_sightings` takes.

    '' counts as null, and rows without an id are dropped.
    """
    return rows.select(
        "snapshot_ts", vf.blank_to_null("id").alias("id"), vf.blank_to_null("user_id").alias("user_id"),
        vf.normalize_key("game_id").alias("game_id"), vf.blank_to_null("language").alias("language"),
        vf.parse_utc("started_at").alias("started_at"), F.col("viewer_count").cast("long").alias("viewer_count"),
        F.lit(source).alias("source")).where(F.col("id").isNotNull())


def merge_sightings(seen: DataFrame) -> DataFrame:
    """One row per poll and broadcast: greatest audience, least other values, copies and sources."""
    least = [F.min(c).alias(c) for c in ["user_id", "game_id", "language", "started_at"]]
    return seen.groupBy("snapshot_ts", "id").agg(
        *least, F.max("viewer_count").alias("viewer_count"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("source")).alias("sources"))


def fill_missed_polls(polls: DataFrame, minutes: int = POLL_MINUTES) -> DataFrame:
    """Audience of every broadcast at each poll between its first and its last count.

    ``polls`` has one row per (snapshot_ts, id).  Between two counts that lie
    more than ``minutes`` apart, the missed polls get values on the straight
    line between them.
    """
    step = minutes * 60 * 1_000_000
    at = F.unix_micros("snapshot_ts")
    following = Window.partitionBy("id").orderBy("snapshot_ts")
    points = (polls.where(F.col("viewer_count").isNotNull())
                   .select("id", at.alias("at"), "viewer_count",
                           (F.lead(at).over(following) - at).alias("gap"),
                           (F.lead("viewer_count").over(following) - F.col("viewer_count")).alias("change")))
    missed = F.coalesce(F.floor((F.col("gap") - 1) / step), F.lit(0)).cast("long")
    filled = points.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), missed)))
    risen = F.when(F.col("k") > 0, F.col("change") * (F.col("k") * step / F.col("gap"))).otherwise(F.lit(0.0))
    return filled.select("id", F.timestamp_micros(F.col("at") + F.col("k") * step).alias("snapshot_ts"),
                         (F.col("viewer_count") + risen).alias("viewers"), (F.col("k") > 0).alias("estimated"))


def game_moves(rows: DataFrame) -> DataFrame:
    """How often broadcasters follow a broadcast of one game by one of another, or of the same.

    Rows are first reduced to broadcasts, so the ordering per broadcaster
    covers only what that one person has started.
    """
    broadcasts = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id", "id")
                      .agg(F.min("snapshot_ts").alias("start"), F.min(vf.normalize_key("game_id")).alias("from_game_id"))
                      .where(F.col("from_game_id").isNotNull()))
    in_order = Window.partitionBy("user_id").orderBy("start", "id")
    moves = broadcasts.withColumn("to_game_id", F.lead("from_game_id").over(in_order)).where(F.col("to_game_id").isNotNull())
    by_user = moves.groupBy("from_game_id", "to_game_id", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    pairs = by_user.groupBy("from_game_id", "to_game_id").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("broadcasters"))
    all_moves = F.sum("moves").over(Window.partitionBy("from_game_id"))
    return pairs.withColumn("share", F.col("moves") / all_moves)
