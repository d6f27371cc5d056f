"""Streaming jobs over the landed tables, run until everything landed is processed.

Each run gets fresh output and checkpoint folders under the shared work
folder; pass ``target`` and ``checkpoint`` to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.session import new_run_dir
from viewscope.sources import landing
from viewscope.streaming import jobs


def _folders(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return target or f"{run}/out", checkpoint or f"{run}/checkpoint"


def _snapshots(data_dir: str) -> str:
    return landing.stream_source(data_dir, landing.STREAM_SNAPSHOTS)


def stream_hourly_viewers(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Hourly audience totals by poll time from the streamed landing, late rows dropped."""
    target, checkpoint = _folders(spark, "hourly_viewers", target, checkpoint)
    return jobs.hourly_viewers(spark, _snapshots(data_dir), target, checkpoint)


def stream_sliding_game_totals(spark: SparkSession, data_dir: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Audience per game over sliding one-hour windows from the streamed landing."""
    target, checkpoint = _folders(spark, "sliding_game_totals", target, checkpoint)
    return jobs.sliding_game_totals(spark, _snapshots(data_dir), target, checkpoint)


def stream_broadcaster_sessions(spark: SparkSession, data_dir: str, target: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Broadcaster sessions from the streamed landing."""
    target, checkpoint = _folders(spark, "broadcaster_sessions", target, checkpoint)
    return jobs.broadcaster_sessions(spark, _snapshots(data_dir), target, checkpoint)


def stream_late_rows(spark: SparkSession, data_dir: str, target: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Late rows of the streamed landing, split from the on-time main table."""
    target, checkpoint = _folders(spark, "late_rows", target, checkpoint)
    return jobs.late_rows(spark, _snapshots(data_dir), target, checkpoint)


def stream_snapshot_totals(spark: SparkSession, data_dir: str, target: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Per-poll totals from the streamed landing, updated in place."""
    target, checkpoint = _folders(spark, "snapshot_totals", target, checkpoint)
    return jobs.snapshot_totals(spark, _snapshots(data_dir), target, checkpoint)


def stream_game_concurrency(spark: SparkSession, data_dir: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Concurrent viewers per poll and game from the streamed landing, corrected by late rows."""
    target, checkpoint = _folders(spark, "game_concurrency", target, checkpoint)
    return jobs.game_concurrency(spark, _snapshots(data_dir), target, checkpoint)


def stream_language_minutes(spark: SparkSession, data_dir: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Viewer-minutes per hour and language from the streamed landing, late rows dropped."""
    target, checkpoint = _folders(spark, "language_minutes", target, checkpoint)
    return jobs.language_minutes(spark, _snapshots(data_dir), target, checkpoint)


def stream_upsert_history(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The broadcast history table, merged from the streamed landing."""
    target, checkpoint = _folders(spark, "broadcast_history", target, checkpoint)
    return jobs.upsert_history(spark, _snapshots(data_dir), target, checkpoint)


def refresh_snapshot(spark: SparkSession, data_dir: str, target: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Publish the newest landed page snapshot from the streamed page landing."""
    target, checkpoint = _folders(spark, "streams", target, checkpoint)
    return jobs.refresh_snapshot(spark, landing.stream_source(data_dir, landing.STREAM_PAGES),
                                 landing.game_dim(spark, data_dir), landing.game_catalog(spark, data_dir),
                                 target, checkpoint)
