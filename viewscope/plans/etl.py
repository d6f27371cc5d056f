"""Extract, transform and load jobs over the landed API pages and extract CSVs."""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators import games as g
from viewscope.operators.broadcasts import filter_languages as keep_languages
from viewscope.operators.broadcasts import process_broadcasts, project_processed
from viewscope.operators.calendar import add_calendar as calendar_columns
from viewscope.operators.pages import bound_pages, flatten_game_pages as flatten_games, flatten_pages, page_flags
from viewscope.plans.common import catalog_names, dimension_names
from viewscope.schema import SNAPSHOT_COLUMNS, PROCESSED_COLUMNS, RAW_STREAM_FIELDS, struct_of
from viewscope.session import new_run_dir
from viewscope.sources import landing
from viewscope.sources.extract_csv import read_processed_csv, type_extract_rows, write_processed_csv
from viewscope.sources.lookup import write_for_lookups
from viewscope.sources.tables import (commit_version, latest_commit, open_table, overwrite_parquet,
                                      read_clustered, replace_table, write_clustered, write_version)

log = logging.getLogger(__name__)

CSV_PROCESSED_COLUMNS = ["extracted_at"] + SNAPSHOT_COLUMNS
CLUSTERED_COLUMNS = ["snapshot_ts"] + SNAPSHOT_COLUMNS
STAGES = ["raw_streams", "games", "processed", "loaded"]


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation, fallback: DataFrame) -> int:
    """Rows counted by an observation while writing, else by counting ``fallback``.

    An input the optimizer proves empty can be folded away together with
    its observation; the fallback count is then cheap.
    """
    try:
        value = obs.get.get("rows")
    except (Py4JJavaError, PySparkException):
        value = None
    return int(value) if value is not None else fallback.count()


def _latest_snapshot(frame: DataFrame) -> dt.datetime | None:
    """The greatest snapshot_ts; one scalar, read from that column only."""
    return frame.agg(F.max("snapshot_ts")).first()[0]


@dataclass
class SnapshotLoad:
    """Outcome of loading one snapshot."""

    snapshot_ts: dt.datetime | None
    published: bool
    version_path: str | None
    counts: dict[str, int] = field(default_factory=dict)
    rows: DataFrame | None = None


def load_snapshot(spark: SparkSession, pages: DataFrame, dimension: DataFrame, catalog: DataFrame | None,
                  target: str, snapshot_ts: dt.datetime | None = None, langs=None,
                  max_pages: int = 5) -> SnapshotLoad:
    """Extract, transform and load one polled snapshot from landed pages.

    Pages are bounded as the polling client would fetch them, flattened
    to one row per broadcast, filtered by language and processed.  The
    result is written whole as a new version of ``target`` and published
    only when it has rows; an empty snapshot leaves the published table
    as it was.  Row counts per stage are observed while writing.
    """
    if snapshot_ts is None:
        snapshot_ts = _latest_snapshot(pages.select("snapshot_ts"))
    schema = struct_of(SNAPSHOT_COLUMNS)
    if snapshot_ts is None:
        previous = latest_commit(spark, target)
        counts = {"raw_streams": 0, "games": 0, "processed": 0,
                  "loaded": int(previous["row_count"] or 0) if previous else 0}
        return SnapshotLoad(None, False, None, counts, spark.createDataFrame([], schema))
    snapshot_pages = pages.where(F.col("snapshot_ts") == F.lit(snapshot_ts))
    raw = flatten_pages(bound_pages(snapshot_pages, max_pages), keep=[])
    if "game_id" not in raw.columns:
        raise ValueError("broadcast rows have no 'game_id' column")
    names = g.naming_dimension(g.clean_games(dimension),
                               g.clean_games(catalog) if catalog is not None else None)
    use_row_names = g.has_row_names(keep_languages(raw, langs))
    observed_raw, raw_obs = _count(raw, "raw_streams")
    processed = process_broadcasts(keep_languages(observed_raw, langs), names,
                                   columns=SNAPSHOT_COLUMNS, use_row_names=use_row_names)
    observed, processed_obs = _count(processed, "processed")
    version = write_version(observed, target, label="snapshot")
    raw_rows = observed_rows(raw_obs, raw)
    processed_rows = observed_rows(processed_obs, spark.read.parquet(version))
    games_rows = g.distinct_game_ids(raw).join(names, "game_id", "left_semi").count()
    published = processed_rows > 0
    if published:
        commit_version(spark, target, version, snapshot_ts, processed_rows)
        loaded = processed_rows
    else:
        previous = latest_commit(spark, target)
        loaded = int(previous["row_count"] or 0) if previous else 0
    counts = {"raw_streams": raw_rows, "games": games_rows, "processed": processed_rows, "loaded": loaded}
    log.info("snapshot %s: %s", snapshot_ts, counts)
    rows = spark.read.schema(schema).parquet(version) if published else spark.createDataFrame([], schema)
    return SnapshotLoad(snapshot_ts, published, version if published else None, counts, rows)


def snapshot_etl(spark: SparkSession, data_dir: str, snapshot_ts: dt.datetime | None = None,
                 langs=None, target: str | None = None, max_pages: int = 5) -> DataFrame:
    """Load one snapshot (default the latest) from landed pages; return its processed rows."""
    target = target or new_run_dir(spark, "streams")
    result = load_snapshot(spark, landing.stream_pages(spark, data_dir), landing.game_dim(spark, data_dir),
                           landing.game_catalog(spark, data_dir), target, snapshot_ts, langs, max_pages)
    return result.rows


def stage_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Row counts at each stage of loading the latest snapshot, with an empty flag."""
    target = target or new_run_dir(spark, "streams")
    result = load_snapshot(spark, landing.stream_pages(spark, data_dir), landing.game_dim(spark, data_dir),
                           landing.game_catalog(spark, data_dir), target)
    rows = [(stage, int(result.counts[stage]), int(result.counts[stage]) == 0) for stage in STAGES]
    return spark.createDataFrame(rows, "stage string, row_count long, is_empty boolean")


def flatten_stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed stream page flattened to one row per broadcast element."""
    return flatten_pages(landing.stream_pages(spark, data_dir))


def bound_stream_pages(spark: SparkSession, data_dir: str, max_pages: int = 5) -> DataFrame:
    """The pages a polling run would have fetched, with their item counts."""
    slim = page_flags(landing.stream_pages(spark, data_dir)).select(
        "snapshot_ts", "request_language", "page_no", "item_count", "has_cursor", "is_last")
    return bound_pages(slim, max_pages).select("snapshot_ts", "request_language", "page_no",
                                               "item_count", "has_cursor")


def flatten_game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed game lookup responses flattened to one row per returned game."""
    return flatten_games(landing.game_pages(spark, data_dir))


@dataclass
class ExtractLanding:
    """Outcome of landing the raw extract."""

    streams_path: str
    games_path: str
    counts: dict[str, int]


def land_extract(spark: SparkSession, pages: DataFrame, dimension: DataFrame, catalog: DataFrame,
                 target: str, max_pages: int = 5) -> ExtractLanding:
    """Land every snapshot's bounded pages as raw rows, and the games they need.

    Both tables are overwritten.  The games table holds one full row per
    key the rows use that the dimension or the catalog knows, dimension
    rows first.  An empty extract lands two empty tables and counts zero.
    """
    raw = flatten_pages(bound_pages(pages, max_pages))
    observed, obs = _count(raw, "raw_streams")
    streams_path = f"{target.rstrip('/')}/raw_streams"
    overwrite_parquet(observed, streams_path)
    dim_rows = g.clean_game_rows(dimension)
    extra = g.clean_game_rows(catalog).join(dim_rows.select("game_id"), "game_id", "left_anti")
    used = g.distinct_game_ids(spark.read.parquet(streams_path))
    needed = dim_rows.unionByName(extra).join(used, "game_id", "left_semi")
    games_path = f"{target.rstrip('/')}/raw_games"
    overwrite_parquet(needed.select(F.col("game_id").alias("id"), F.col("game_name").alias("name"),
                                    "box_art_url"), games_path)
    counts = {"raw_streams": observed_rows(obs, spark.read.parquet(streams_path)),
              "games": spark.read.parquet(games_path).count()}
    if counts["raw_streams"] == 0:
        log.warning("empty extract: no broadcast rows landed")
    return ExtractLanding(streams_path, games_path, counts)


def land_raw_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land the bounded pages of every snapshot; return the raw rows as landed."""
    target = target or new_run_dir(spark, "extract")
    result = land_extract(spark, landing.stream_pages(spark, data_dir), landing.game_dim(spark, data_dir),
                          landing.game_catalog(spark, data_dir), target)
    return spark.read.parquet(result.streams_path).select(
        "snapshot_ts", "request_language", "page_no", *RAW_STREAM_FIELDS)


def read_stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text extract landing as typed raw columns."""
    return type_extract_rows(landing.stream_csv(spark, data_dir))


def transform_extract(typed: DataFrame, names: DataFrame) -> DataFrame:
    """Typed extract rows to processed rows, naming games once per extract run."""
    timed = calendar_columns(typed)
    named = g.assign_game_names_per_unit(timed, names, unit="extracted_at")
    return project_processed(named, columns=CSV_PROCESSED_COLUMNS)


def csv_transform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed extract rows, names from the backfilled dimension where runs lack them."""
    names = g.naming_dimension(dimension_names(spark, data_dir), catalog_names(spark, data_dir))
    return transform_extract(read_stream_csv(spark, data_dir), names)


def csv_transform_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type, enrich and load the extract landing; overwrite ``target`` and read it back."""
    target = target or new_run_dir(spark, "processed")
    overwrite_parquet(csv_transform_rows(spark, data_dir), target)
    return spark.read.parquet(target).select(*CSV_PROCESSED_COLUMNS)


def export_processed_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write processed extract rows as CSV with a header and return them as read back."""
    target = target or new_run_dir(spark, "processed_csv")
    write_processed_csv(csv_transform_rows(spark, data_dir), target)
    return read_processed_csv(spark, target).select(*CSV_PROCESSED_COLUMNS)


def filter_languages(spark: SparkSession, data_dir: str, langs=None) -> DataFrame:
    """Broadcast rows whose language is in a comma-separated list."""
    return keep_languages(landing.stream_snapshots(spark, data_dir), langs)


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broadcast row with its UTC start instant, hour, weekday and weekend flag."""
    rows = landing.stream_snapshots(spark, data_dir).select("id", "snapshot_ts", "started_at")
    return calendar_columns(rows, instant_col="start_utc").select(
        "id", "snapshot_ts", "started_at", "start_utc", "hour_of_day", "weekday", "is_weekend")


def _processed_snapshots(spark: SparkSession, data_dir: str, rows: DataFrame, leading, columns) -> DataFrame:
    return process_broadcasts(rows, dimension_names(spark, data_dir), leading=leading, columns=columns)


def replace_streams_table(spark: SparkSession, data_dir: str, name: str = "streams",
                          url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the published broadcast table with the newest snapshot of the flat landing."""
    snapshots = landing.stream_snapshots(spark, data_dir)
    newest = _latest_snapshot(snapshots.select("snapshot_ts"))
    rows = snapshots.where(F.col("snapshot_ts") == F.lit(newest)) if newest is not None else snapshots.limit(0)
    processed = _processed_snapshots(spark, data_dir, rows, None, PROCESSED_COLUMNS)
    return replace_table(processed, name, url, properties).select(*PROCESSED_COLUMNS)


def publish_clustered_streams(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all processed broadcast rows partitioned by language and clustered for lookups."""
    target = target or new_run_dir(spark, "streams_clustered")
    processed = _processed_snapshots(spark, data_dir, landing.stream_snapshots(spark, data_dir),
                                     ["snapshot_ts"], SNAPSHOT_COLUMNS)
    write_clustered(processed, target)
    return read_clustered(spark, target, struct_of(CLUSTERED_COLUMNS))


LOOKUP_COLUMNS = ["started_at", "game_id", "language", "hour_of_day"]


def find_broadcasts(spark: SparkSession, data_dir: str, started_from: dt.datetime | str | None = None,
                    started_to: dt.datetime | str | None = None, game_id: str | None = None, language: str | None = None,
                    hour_of_day: int | None = None, table_path: str | None = None, files: int | None = None) -> DataFrame:
    """Stored broadcast rows by start time, game, language and start hour, each alone or together.

    ``started_from`` is included, ``started_to`` is not; both are UTC instants.
    Without a condition, starts at 20:00 to 20:59 are looked up.  Each condition
    reaches the scan, which skips the files and row groups outside it.
    ``table_path`` is a table that an earlier call stored; if nothing is there
    yet, or it isn't given, the table is first stored from the landing.
    """
    path = table_path or new_run_dir(spark, "streams_lookup")
    schema = struct_of(CLUSTERED_COLUMNS)
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        processed = _processed_snapshots(spark, data_dir, landing.stream_snapshots(spark, data_dir), ["snapshot_ts"], SNAPSHOT_COLUMNS)
        write_for_lookups(processed, path, LOOKUP_COLUMNS, files)
        rows = spark.read.schema(schema).parquet(path)
    if all(x is None for x in (started_from, started_to, game_id, language, hour_of_day)):
        hour_of_day = 20
    instant = lambda x: vf.parse_utc(F.lit(x)) if isinstance(x, str) else F.lit(x)
    conditions = [(started_from, lambda x: F.col("started_at") >= instant(x)), (started_to, lambda x: F.col("started_at") < instant(x)),
                  (game_id, lambda x: F.col("game_id") == re.sub(r"\.0\Z", "", x)), (language, lambda x: F.col("language") == x),
                  (hour_of_day, lambda x: F.col("hour_of_day") == int(x))]
    for value, holds in conditions:
        if value is not None:
            rows = rows.where(holds(value))
    return rows


DEFAULT_STREAMS_SQL = """
SELECT language, game_name, count(*) AS stream_count, sum(viewer_count) AS total_viewers,
       max(viewer_count) AS max_viewers
FROM streams
GROUP BY language, game_name
"""


def query_streams_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_STREAMS_SQL,
                      table_path: str | None = None) -> DataFrame:
    """Run a SQL statement over the stored broadcast table, visible to it as ``streams``.

    ``table_path`` is the folder of a published table, a plain folder of
    Parquet files or the name of a catalog table.  Without it the processed
    table is first stored from the landing.  The name is a temporary view
    that exists only while the statement is analysed.
    """
    stored = open_table(spark, table_path) if table_path else publish_clustered_streams(spark, data_dir)
    stored.createOrReplaceTempView("streams")
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView("streams")
