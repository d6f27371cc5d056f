"""Weekday report jobs: rows with a parseable UTC start, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.operators import week as wk
from viewscope.plans.common import timed_broadcasts

DAILY_COLUMNS = ["weekday", "is_weekend", "stream_count", "avg_viewers", "total_viewers",
                 "max_viewers", "min_viewers"]


def _daily(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    return wk.daily_stats(timed_broadcasts(spark, data_dir, table_path))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures and minimum per UTC start weekday present."""
    return _daily(spark, data_dir).select(*DAILY_COLUMNS)


def weekend_report(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Monday to Sunday with day type; days without rows have nulls.

    Reads the landing, or the stored table at ``table_path``.
    """
    return wk.complete_week(_daily(spark, data_dir, table_path))


def day_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday: mean of daily averages and sums."""
    return wk.day_type_summary(_daily(spark, data_dir))


def weekend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend lift over weekdays in percent, with a label."""
    return wk.weekend_lift(_daily(spark, data_dir))


def best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst day within weekends and within weekdays."""
    return wk.best_worst_days(_daily(spark, data_dir))
