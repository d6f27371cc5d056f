"""Hourly activity and its forecast from the usual value of each hour of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_HOURS = 7 * 24


def hourly_activity(rows: DataFrame) -> DataFrame:
    """``(hour_no, activity)``: distinct broadcasts and polls per UTC hour, counted from 1970."""
    polls = rows.select("snapshot_ts", "id").where(F.col("id").isNotNull()).distinct()
    hour = F.floor(F.unix_seconds("snapshot_ts") / 3600).cast("long")
    return polls.groupBy(hour.alias("hour_no")).agg(F.count(F.lit(1)).alias("activity"))


def forecast_weeks(activity: DataFrame) -> DataFrame:
    """Forecasts for the last week with polls, the test week, and for the week after it.

    An hour's forecast is the median activity of the same hour of the day:
    over the days before the test week for that week itself, over all days
    for the next.  ``constant`` is the plain mean of the days before, to
    compare with.  Hours without polls have activity 0.
    """
    day = F.floor(F.col("hour_no") / 24)
    span = activity.agg((F.min(day) * 24).alias("first"), (F.max(day) * 24 + 24).alias("next"))
    hours = (span.withColumn("test", F.col("next") - WEEK_HOURS)
                 .select("*", F.explode(F.sequence(F.least("first", "test"), F.col("next") + WEEK_HOURS - 1)).alias("hour_no")))
    series = hours.join(activity, "hour_no", "left").select(
        "hour_no", (F.col("hour_no") % 24).alias("hour_of_day"), (F.col("hour_no") >= F.col("test")).alias("wanted"),
        (F.col("hour_no") >= F.col("next")).alias("ahead"),
        F.when(F.col("hour_no") < F.col("next"), F.coalesce("activity", F.lit(0))).alias("actual"),
        (F.col("hour_no") >= F.col("first")).alias("polled"))
    before = F.when(~F.col("wanted"), F.col("actual"))
    usual = series.groupBy("hour_of_day").agg(
        F.median(before).alias("usual_before"), F.median(F.when(F.col("polled"), F.col("actual"))).alias("usual"),
        F.sum(before).alias("total"), F.count(before).alias("n"))
    whole_day = Window.partitionBy()  # 24 rows
    usual = usual.withColumn("constant", F.try_divide(F.sum("total").over(whole_day), F.sum("n").over(whole_day)))
    return (series.where("wanted").join(usual, "hour_of_day")
                  .select(F.timestamp_seconds(F.col("hour_no") * 3600).alias("hour_start"), F.col("actual").cast("long").alias("actual"),
                          F.when(F.col("ahead"), F.col("usual")).otherwise(F.col("usual_before")).alias("forecast"), "constant"))


def forecast_errors(weeks: DataFrame) -> DataFrame:
    """One row: mean absolute error over the test week, of the forecast and of the constant."""
    error = lambda column: F.avg(F.abs(F.col("actual") - F.col(column)))
    return weeks.where(F.col("actual").isNotNull()).agg(
        F.count(F.lit(1)).alias("hours"), error("forecast").alias("forecast_error"), error("constant").alias("constant_error"))
