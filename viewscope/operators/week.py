"""Audience by UTC start weekday, and weekend against weekday.

After :func:`daily_stats` there are at most seven rows, so the
seven-day spine join is a broadcast of a bounded frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.measures import base_measures

WEEKEND = "Weekend"
WEEKDAY = "Weekday"


def daily_stats(timed: DataFrame) -> DataFrame:
    """Base measures and minimum per start weekday present, with the weekend flag."""
    return (timed.groupBy("day_no").agg(*base_measures(with_min=True))
                 .withColumn("weekday", vf.day_name("day_no"))
                 .withColumn("is_weekend", vf.is_weekend("weekday")))


def week_spine(spark: SparkSession) -> DataFrame:
    """Seven rows, day_no 1 (Monday) to 7 (Sunday), with the day names."""
    return (spark.range(1, 8).select(F.col("id").cast("int").alias("day_no"))
                 .withColumn("weekday", vf.day_name("day_no")))


def complete_week(daily: DataFrame) -> DataFrame:
    """Monday to Sunday; a day without rows has null day type and measures."""
    spine = week_spine(daily.sparkSession)
    joined = spine.join(F.broadcast(daily.drop("weekday")), "day_no", "left")
    return joined.select(
        "day_no", "weekday", vf.day_type("is_weekend").alias("day_type"),
        "stream_count", "avg_viewers", "total_viewers", "max_viewers", "min_viewers")


def filter_day_type(daily: DataFrame, weekend: bool) -> DataFrame:
    """Keep the weekend days or the weekdays of a daily frame."""
    return daily.where(F.col("is_weekend") == F.lit(weekend))


def order_weekdays(daily: DataFrame) -> DataFrame:
    """Daily rows in calendar order, Monday first (for display)."""
    return daily.orderBy("day_no")


def day_breakdown(daily: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday: weekday, day type and the three main measures."""
    return complete_week(daily).select("day_no", "weekday", "day_type", "avg_viewers", "total_viewers",
                                       "stream_count")


def _two_day_types(one: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn one row of weekday/weekend columns into two rows by day type."""
    rows = F.array(*[
        F.struct(F.lit(label).alias("day_type"),
                 *[F.col(cols[i]).alias(name) for name, cols in fields.items()])
        for i, label in enumerate([WEEKDAY, WEEKEND])
    ])
    return one.select(F.inline(rows))


def day_type_summary(daily: DataFrame) -> DataFrame:
    """Weekday and weekend rows: mean of daily averages, summed audience and rows.

    Each day weighs one in the mean.  An absent type has a null mean and
    zero sums.
    """
    def part(flag: bool):
        inside = F.col("is_weekend") == flag
        return (F.avg(F.when(inside, F.col("avg_viewers"))),
                F.coalesce(F.sum(F.when(inside, F.col("total_viewers"))), F.lit(0)).cast("long"),
                F.coalesce(F.sum(F.when(inside, F.col("stream_count"))), F.lit(0)).cast("long"))
    wd, we = part(False), part(True)
    one = daily.agg(wd[0].alias("wd_mean"), wd[1].alias("wd_total"), wd[2].alias("wd_count"),
                    we[0].alias("we_mean"), we[1].alias("we_total"), we[2].alias("we_count"))
    return _two_day_types(one, {
        "mean_daily_avg": ("wd_mean", "we_mean"),
        "total_viewers": ("wd_total", "we_total"),
        "stream_count": ("wd_count", "we_count"),
    })


def weekend_lift(daily: DataFrame) -> DataFrame:
    """How far the weekend's mean daily average is above the weekday's, in percent.

    Null when either mean is null or the weekday mean is 0.
    """
    one = daily.agg(
        F.avg(F.when(F.col("is_weekend"), F.col("avg_viewers"))).alias("weekend_avg"),
        F.avg(F.when(~F.col("is_weekend"), F.col("avg_viewers"))).alias("weekday_avg"),
    )
    lift = F.when(F.col("weekday_avg") != 0,
                  (F.col("weekend_avg") - F.col("weekday_avg")) / F.col("weekday_avg") * 100)
    return (one.withColumn("lift_pct", lift)
               .withColumn("lift_label", vf.signed_pct_label("lift_pct")))


def best_worst_days(daily: DataFrame) -> DataFrame:
    """Per day type, the days with the largest and smallest average.

    Days with a null average are skipped; ties go to the earlier day from
    Monday.  A type with no such day has nulls.
    """
    def pick(flag: bool):
        valid = (F.col("is_weekend") == flag) & F.col("avg_viewers").isNotNull()
        best_key = F.when(valid, F.struct(F.col("avg_viewers"), -F.col("day_no")))
        worst_key = F.when(valid, F.struct(F.col("avg_viewers"), F.col("day_no")))
        day = F.when(valid, F.col("weekday"))
        value = F.when(valid, F.col("avg_viewers"))
        return F.max_by(day, best_key), F.max(value), F.min_by(day, worst_key), F.min(value)
    wd, we = pick(False), pick(True)
    names = ["best_day", "best_avg", "worst_day", "worst_avg"]
    one = daily.agg(*[c.alias(f"wd_{n}") for c, n in zip(wd, names)],
                    *[c.alias(f"we_{n}") for c, n in zip(we, names)])
    return _two_day_types(one, {n: (f"wd_{n}", f"we_{n}") for n in names})
