"""Recurring runs: load and report in one go, and forecast the coming week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.operators import forecast as fc
from viewscope.operators import game_report as gr
from viewscope.operators import hours as h
from viewscope.operators import week as wk
from viewscope.plans.common import stored_starts
from viewscope.plans.etl import snapshot_etl
from viewscope.schema import SNAPSHOT_COLUMNS, struct_of
from viewscope.session import new_run_dir
from viewscope.sources import landing
from viewscope.sources.tables import overwrite_parquet, read_published

REPORT_ROW = ("report string, position int, label string, category string, stream_count long, avg_viewers double, "
              "total_viewers long, max_viewers long")


def report_rows(table: DataFrame) -> DataFrame:
    """The games, hours and weekday reports over a processed table, in one common form."""
    starts = stored_starts(table)
    no_category = F.lit(None).cast("string")
    parts = [
        (gr.top_games(gr.game_stats(table)), "top_games", "rank", F.col("game_name"), no_category),
        (h.hour_bands(h.hourly_stats(starts)), "peak_hours", "hour_of_day", F.col("hour_of_day").cast("string"), F.col("category")),
        (wk.complete_week(wk.daily_stats(starts)), "weekend", "day_no", F.col("weekday"), F.col("day_type")),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report"), F.col(position).alias("position"), label.alias("label"), category.alias("category"),
                    "stream_count", "avg_viewers", "total_viewers", "max_viewers")
        for rows, name, position, label, category in parts])


def run_and_report(spark: SparkSession, data_dir: str, langs=None, max_pages: int = 5,
                   target: str | None = None) -> DataFrame:
    """Load the newest landed snapshot into the published table, then report from that table.

    A snapshot without rows leaves the table of an earlier run in place, and
    that is what the reports show.  Pass the same ``target`` to every run.
    """
    target = target or new_run_dir(spark, "streams")
    snapshot_etl(spark, data_dir, langs=langs, target=target, max_pages=max_pages)
    table = read_published(spark, target, struct_of(SNAPSHOT_COLUMNS))
    return spark.createDataFrame([], REPORT_ROW) if table is None else report_rows(table)


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both weeks, from hourly counts that are stored first so that the landing is read once."""
    path = new_run_dir(spark, "hourly_activity")
    overwrite_parquet(fc.hourly_activity(landing.stream_snapshots(spark, data_dir)), path)
    return fc.forecast_weeks(spark.read.schema("hour_no long, activity long").parquet(path))


def forecast_live_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcasts expected in each hour of the coming week, and of the last one for comparison."""
    return _forecast(spark, data_dir).select("hour_start", "actual", "forecast")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far last week's forecasts were off, beside always forecasting the mean."""
    return fc.forecast_errors(_forecast(spark, data_dir))
