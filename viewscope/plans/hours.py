"""Start-hour report jobs: rows with a parseable UTC start, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewscope.operators import hours as h
from viewscope.plans.common import timed_broadcasts


def hourly_stats(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Base measures and minimum per UTC start hour present."""
    return h.hourly_stats(timed_broadcasts(spark, data_dir, table_path))


def peak_hours_report(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Hourly measures with each hour classed peak, off-peak or normal.

    Reads the landing, or the stored table at ``table_path``.
    """
    return h.hour_bands(hourly_stats(spark, data_dir, table_path))


def hourly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first and third quartiles of the hourly averages."""
    return h.hourly_quartiles(hourly_stats(spark, data_dir))


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and mean average of the peak and off-peak bands."""
    return h.band_summary(peak_hours_report(spark, data_dir))


def hourly_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of hourly averages."""
    return h.hourly_histogram(hourly_stats(spark, data_dir), bins)


def band_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the hourly averages in each band."""
    return h.band_box_stats(peak_hours_report(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` start hours with the highest average audience."""
    return h.top_hours(hourly_stats(spark, data_dir), n)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hour by average and best hour by total."""
    return h.peak_hour(hourly_stats(spark, data_dir))


def lowest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour with the lowest average audience."""
    return h.lowest_hour(hourly_stats(spark, data_dir))


def hourly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels per start hour."""
    return h.hourly_labels(hourly_stats(spark, data_dir))
