"""Calendar features of a broadcast's start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import functions as vf


def add_calendar(df: DataFrame, text_col: str = "started_at", instant_col: str = "started_at") -> DataFrame:
    """Add the UTC start instant, start hour, weekday name and weekend flag.

    ``text_col`` holds the start as ISO 8601 text; the parsed instant is
    written to ``instant_col`` (which may replace the text column).
    Without a start column, hour and weekday are null and the flag false.
    """
    if text_col not in df.columns:
        return df.withColumns({
            instant_col: F.lit(None).cast("timestamp"),
            "hour_of_day": F.lit(None).cast("int"),
            "weekday": F.lit(None).cast("string"),
            "is_weekend": F.lit(False),
        })
    with_instant = df.withColumn(instant_col, vf.parse_utc(text_col))
    weekday = vf.utc_weekday(instant_col)
    return with_instant.withColumns({
        "hour_of_day": vf.utc_hour(instant_col),
        "weekday": weekday,
        "is_weekend": vf.is_weekend(weekday),
    })


def timed_rows(df: DataFrame, text_col: str = "started_at") -> DataFrame:
    """Rows whose start parses, with ``start_utc``, hour, day_no and weekday."""
    start = vf.parse_utc(text_col)
    return (df.withColumn("start_utc", start)
              .where(F.col("start_utc").isNotNull())
              .withColumns({
                  "hour_of_day": vf.utc_hour("start_utc"),
                  "day_no": vf.utc_day_no("start_utc"),
              })
              .withColumn("weekday", vf.day_name("day_no")))
