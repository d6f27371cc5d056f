"""History jobs over the broadcast landing: one row per poll and broadcast, and views on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators import history as hist
from viewscope.operators import timeline as tl
from viewscope.operators.pages import bound_pages, flatten_pages, union_batches
from viewscope.session import new_run_dir
from viewscope.sources import landing
from viewscope.sources.tables import overwrite_parquet


def _snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return landing.stream_snapshots(spark, data_dir).select(*columns)


def dedupe_broadcasts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per broadcast per poll with its largest audience and copy count; written to ``target``."""
    target = target or new_run_dir(spark, "broadcast_polls")
    deduped = hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count"))
    overwrite_parquet(deduped, target)
    return spark.read.parquet(target).select("snapshot_ts", "id", "viewer_count", "copies")


def upsert_broadcast_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landing into a history table keyed by (snapshot_ts, id); return the table."""
    target = target or new_run_dir(spark, "broadcast_history")
    hist.merge_history(spark, target, _snapshots(spark, data_dir, *hist.HISTORY_COLUMNS))
    return hist.read_history(spark, target)


def latest_state_per_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent known state of each broadcast."""
    rows = _snapshots(spark, data_dir, "id", "snapshot_ts", "landed_at", "viewer_count", "user_id",
                      "game_id", "title")
    return hist.latest_state(rows)


def broadcast_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime summary per broadcast over its deduplicated polls."""
    polls = hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count"))
    return hist.broadcast_lifetimes(polls)


def streamer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in each broadcaster's peak audience."""
    return hist.streamer_growth(_snapshots(spark, data_dir, "user_id", "snapshot_ts", "viewer_count"))


def viewer_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls where a broadcast's audience jumped at least fivefold."""
    polls = hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count"))
    return hist.viewer_spikes(polls)


def concurrent_viewers_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the poll with the most concurrent viewers."""
    polls = hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count"))
    return hist.concurrent_peak(hist.poll_totals(polls))


def new_broadcasters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, active broadcasters split into first-time and returning."""
    return hist.new_broadcasters(_snapshots(spark, data_dir, "user_id", "snapshot_ts"))


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcasts appearing, disappearing and staying between consecutive polls."""
    return hist.snapshot_churn(_snapshots(spark, data_dir, "snapshot_ts", "id"))


def poll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: live broadcasts and concurrent viewers, copies counted once."""
    polls = hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count"))
    return hist.poll_totals(polls).select("snapshot_ts", "live", "concurrent")


def broadcast_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated polls with the broadcast's clean game key (see viewer hours)."""
    return hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count", "game_id"),
                             with_game=True).where(F.col("id").isNotNull())


def all_sightings(spark: SparkSession, data_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Cleaned broadcast rows of the flat, page and extract landings, or of those named."""
    extract = lambda: landing.stream_csv(spark, data_dir).withColumnRenamed("extracted_at", "snapshot_ts") \
        .withColumn("viewer_count", vf.whole_number("viewer_count"))
    rows = {"flat": lambda: landing.stream_snapshots(spark, data_dir),
            "pages": lambda: flatten_pages(bound_pages(landing.stream_pages(spark, data_dir))), "csv": extract}
    return union_batches([tl.sightings(rows[name](), name) for name in sources or rows])


def unify_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """What was live when, from flat polls, API pages and extract CSV together; written to ``target``."""
    target = target or new_run_dir(spark, "unified_history")
    overwrite_parquet(tl.merge_sightings(all_sightings(spark, data_dir)), target)
    return spark.read.parquet(target).select("snapshot_ts", "id", "user_id", "game_id", "language", "started_at",
                                             "viewer_count", "copies", "sources")


def fill_missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broadcast's audience poll by poll, estimated where a poll missed it."""
    return tl.fill_missed_polls(hist.dedupe_polls(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count")))


def game_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which game broadcasters turn to next."""
    return tl.game_moves(_snapshots(spark, data_dir, "user_id", "id", "snapshot_ts", "game_id"))


def daily_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's broadcasts and audience grew as late rows landed, as shares of its final figures."""
    return hist.totals_as_known(_snapshots(spark, data_dir, "snapshot_ts", "id", "viewer_count", "landed_at"))
