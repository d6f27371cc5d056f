"""Structured Streaming jobs over the broadcast and page landings.

Every job takes the landing location, a folder for its output tables and
a checkpoint folder.  Late rows are those landing more than two hours
after their poll, whatever the order in which files are read.  Each
micro-batch is merged into the days that its rows belong to, once, so replays
are harmless and a run costs what has newly landed, not what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators import history as hist
from viewscope.operators.pages import PAGE_KEY, bound_pages, page_flags
from viewscope.plans.etl import load_snapshot
from viewscope.schema import SNAPSHOT_COLUMNS, struct_of
from viewscope.sources.batches import read_batches, write_batch
from viewscope.sources.days import read_days, update_days
from viewscope.sources.tables import latest_commit, read_published
from viewscope.streaming.runner import landing_stream, run_available

LATE_AFTER_SECONDS = 2 * 3600


def on_time(rows: DataFrame) -> DataFrame:
    """Rows landing at most two hours after their poll."""
    lateness = F.unix_micros("landed_at") - F.unix_micros("snapshot_ts")
    return rows.where(lateness <= LATE_AFTER_SECONDS * 1_000_000)


def _update_days(rows: DataFrame, target: str, checkpoint: str, schema: str, at: str, reduce, combine, summarise=None) -> DataFrame:
    """Merge ``reduce(batch)`` of every micro-batch landed since the last run into the days it belongs to; return the results.

    Only those days are read and written.  A micro-batch is known by its
    checkpoint and number, so use one checkpoint per target.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        update_days(reduce(batch), target, schema, at, combine, summarise, name=f"{checkpoint}#{batch_id}")

    run_available(rows.writeStream.foreachBatch(sink), checkpoint)
    return read_days(rows.sparkSession, target, schema, summarise)


def hourly_viewers(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly audience totals by poll time, late rows dropped; returns the result table.

    Windows are whole UTC hours of snapshot_ts.  One row per window and
    broadcast is kept, so that each broadcast counts once however its rows arrive.
    """
    def reduce(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), "id")
                     .agg(F.count(F.lit(1)).alias("stream_count"), F.sum("viewer_count").alias("total_viewers"))
                     .select(F.col("w.start").alias("window_start"), "id", "stream_count", "total_viewers"))

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("window_start", "id").agg(
            F.sum("stream_count").alias("stream_count"), F.sum("total_viewers").alias("total_viewers"))

    def summarise(broadcasts: DataFrame) -> DataFrame:
        return broadcasts.groupBy("window_start").agg(
            F.sum("stream_count").alias("stream_count"), F.sum("total_viewers").alias("total_viewers"), F.count("id").alias("broadcasts"))

    windows = _update_days(on_time(landing_stream(spark, landing, max_files_per_trigger)), target, checkpoint,
                           "window_start timestamp, id string, stream_count long, total_viewers long", "window_start", reduce, combine, summarise)
    return windows.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          "stream_count", "total_viewers", "broadcasts")


def sliding_game_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Audience per clean game key over one-hour windows sliding every fifteen minutes."""
    def reduce(batch: DataFrame) -> DataFrame:
        quarters = (batch.withColumn("game_id", vf.normalize_key("game_id")).where(F.col("game_id").isNotNull())
                         .groupBy(F.window("snapshot_ts", "15 minutes").alias("q"), "game_id")
                         .agg(F.count(F.lit(1)).alias("stream_count"), F.sum("viewer_count").alias("total_viewers"))
                         .select(F.col("q.start").alias("quarter"), "game_id", "stream_count", "total_viewers"))
        return combine(quarters.select(F.window("quarter", "1 hour", "15 minutes").alias("w"), "game_id", "stream_count", "total_viewers")
                               .select(F.col("w.start").alias("window_start"), "game_id", "stream_count", "total_viewers"))

    def combine(windows: DataFrame) -> DataFrame:
        return windows.groupBy("window_start", "game_id").agg(
            F.sum("stream_count").alias("stream_count"), F.sum("total_viewers").alias("total_viewers"))

    windows = _update_days(on_time(landing_stream(spark, landing, max_files_per_trigger)), target, checkpoint,
                           "window_start timestamp, game_id string, stream_count long, total_viewers long", "window_start", reduce, combine)
    return windows.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "game_id",
                          "stream_count", "total_viewers")


LATE_COLUMNS = "id string, snapshot_ts timestamp, landed_at timestamp, viewer_count long, lateness_seconds long"


def late_rows(spark: SparkSession, landing: str, target: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Split landed rows into the main table (on time) and a late table; returns late rows."""
    rows = landing_stream(spark, landing, max_files_per_trigger)
    lateness = F.unix_micros("landed_at") - F.unix_micros("snapshot_ts")
    is_late = lateness > LATE_AFTER_SECONDS * 1_000_000

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~is_late), f"{target}/main", batch_id)
        write_batch(batch.where(is_late).select("id", "snapshot_ts", "landed_at", "viewer_count",
                                                F.floor(lateness / 1_000_000).cast("long").alias("lateness_seconds")),
                    f"{target}/late", batch_id)

    run_available(rows.writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, f"{target}/late", LATE_COLUMNS)


def upsert_history(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every micro-batch of landed rows into the history table keyed by (snapshot_ts, id)."""
    rows = landing_stream(spark, landing, max_files_per_trigger).select(*hist.HISTORY_COLUMNS)
    return _update_days(rows, target, checkpoint, hist.HISTORY_SCHEMA, "snapshot_ts", hist.latest_per_key, hist.latest_per_key)


def snapshot_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-poll live broadcasts and concurrent viewers, copies counted once, late rows included."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("snapshot_ts", "id").agg(F.max("viewer_count").alias("viewer_count"))

    rows = landing_stream(spark, landing, max_files_per_trigger).select("snapshot_ts", "id", "viewer_count")
    return _update_days(rows, target, checkpoint, "snapshot_ts timestamp, id string, viewer_count long", "snapshot_ts", reduce, reduce,
                        lambda polls: hist.poll_totals(polls).select("snapshot_ts", "live", "concurrent"))


def game_concurrency(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Live broadcasts and concurrent viewers per poll and game, late rows included.

    Games are settled over all copies of a broadcast in a poll, so a late
    copy can move it from one game to another.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("snapshot_ts", "id").agg(F.max("viewer_count").alias("viewer_count"), F.min("game_id").alias("game_id"))

    def summarise(polls: DataFrame) -> DataFrame:
        return polls.groupBy("snapshot_ts", "game_id").agg(
            F.count(F.lit(1)).alias("live"), F.coalesce(F.sum("viewer_count"), F.lit(0)).alias("concurrent"))

    rows = landing_stream(spark, landing, max_files_per_trigger).select(
        "snapshot_ts", "id", "viewer_count", vf.normalize_key("game_id").alias("game_id"))
    return _update_days(rows, target, checkpoint, "snapshot_ts timestamp, id string, viewer_count long, game_id string",
                        "snapshot_ts", reduce, reduce, summarise).where("game_id IS NOT NULL")


MINUTES_PER_POLL = 15


def language_minutes(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Viewer-minutes per UTC hour and language, late rows dropped; null is a language of its own."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("snapshot_ts", "id").agg(F.max("viewer_count").alias("viewer_count"), F.min("language").alias("language"))

    def summarise(polls: DataFrame) -> DataFrame:
        hours = polls.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), "language").agg(
            (F.coalesce(F.sum("viewer_count"), F.lit(0)) * MINUTES_PER_POLL).alias("viewer_minutes"))
        return hours.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "language", "viewer_minutes")

    return _update_days(on_time(landing_stream(spark, landing, max_files_per_trigger)), target, checkpoint,
                        "snapshot_ts timestamp, id string, viewer_count long, language string", "snapshot_ts", reduce, reduce, summarise)


SESSION_GAP_SECONDS = 45 * 60


def join_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per broadcaster from parts of them that do not overlap.

    A new session starts wherever ``gap_seconds`` or more lie between the end
    of one part and the start of the next.
    """
    ordered = Window.partitionBy("user_id").orderBy("session_start")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(ordered))
    starts = parts.withColumn("_new", F.coalesce(gap >= gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("polls").alias("polls"),
        F.max("peak_viewers").alias("peak_viewers"),
    ).drop("_session")


def sessions_from_presence(presence: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per broadcaster from one (user_id, snapshot_ts, peak_viewers) row per poll."""
    return join_sessions(presence.select("user_id", F.col("snapshot_ts").alias("session_start"), F.col("snapshot_ts").alias("session_end"),
                                         F.lit(1).cast("long").alias("polls"), "peak_viewers"), gap_seconds)


def broadcaster_sessions(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per broadcaster: runs of polls with no gap of 45 minutes or more.

    One row per user and poll is kept, and the sessions within each UTC day.  A
    poll that lands later changes its day's sessions alone.  Those that go on
    over midnight are joined when the table is read.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "snapshot_ts").agg(F.max("peak_viewers").alias("peak_viewers"))

    def summarise(polls: DataFrame) -> DataFrame:
        by_day = polls.withColumn("_user", F.struct("user_id", vf.utc_date("snapshot_ts").alias("day")))
        return sessions_from_presence(by_day.drop("user_id").withColumnRenamed("_user", "user_id")).select(
            "session_start", "session_end", F.col("user_id.user_id").alias("user_id"), "polls", "peak_viewers")

    rows = on_time(landing_stream(spark, landing, max_files_per_trigger)) \
        .where(F.col("user_id").isNotNull()) \
        .select("user_id", "snapshot_ts", F.col("viewer_count").alias("peak_viewers"))
    return join_sessions(_update_days(rows, target, checkpoint, "user_id string, snapshot_ts timestamp, peak_viewers long",
                                      "snapshot_ts", reduce, reduce, summarise))


def refresh_snapshot(spark: SparkSession, landing: str, dimension: DataFrame, catalog: DataFrame | None,
                     target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pick up newly landed page snapshots and publish only the newest one that has rows.

    Of each micro-batch's snapshots that are not older than the published one,
    the newest with rows is loaded, from all of its landed pages (pages of one
    snapshot may arrive over several batches).  Others change nothing.  A new
    version becomes visible only once written whole.  Returns the published rows.
    """
    pages = landing_stream(spark, landing, max_files_per_trigger).select("snapshot_ts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        published = latest_commit(session, target)
        arrived = batch.distinct()
        if published is not None and published["snapshot_ts"] is not None:
            arrived = arrived.where(F.col("snapshot_ts") >= F.lit(published["snapshot_ts"]))
        all_pages = session.read.parquet(landing)
        flags = page_flags(all_pages).select(*PAGE_KEY, "item_count", "is_last").join(arrived, "snapshot_ts", "left_semi")
        newest = bound_pages(flags).where("item_count > 0").agg(F.max("snapshot_ts")).first()[0]
        if newest is not None:
            load_snapshot(session, all_pages, dimension, catalog, target, snapshot_ts=newest)

    run_available(pages.writeStream.foreachBatch(sink), checkpoint)
    rows = read_published(spark, target, struct_of(SNAPSHOT_COLUMNS))
    if rows is None:
        return spark.createDataFrame([], struct_of(SNAPSHOT_COLUMNS))
    return rows.select(*SNAPSHOT_COLUMNS)
