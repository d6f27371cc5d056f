"""Audience by UTC start hour: measures, quartile bands, histogram, box statistics.

Everything after :func:`hourly_stats` works on at most 24 rows, so the
windows and array functions used there never see more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.measures import base_measures, top_k

PEAK = "Peak Hours"
OFF_PEAK = "Off-Peak Hours"
NORMAL = "Normal Hours"


def hourly_stats(timed: DataFrame) -> DataFrame:
    """Base measures and minimum per start hour present (rows with a parsed start)."""
    return timed.groupBy("hour_of_day").agg(*base_measures(with_min=True))


def hourly_quartiles(hourly: DataFrame) -> DataFrame:
    """Exact Q1 and Q3 of the hourly averages; one row, null when there are none."""
    return hourly.agg(
        F.percentile("avg_viewers", 0.25).alias("q1"),
        F.percentile("avg_viewers", 0.75).alias("q3"),
    )


def hour_bands(hourly: DataFrame) -> DataFrame:
    """Class each hour: above Q3 is peak, below Q1 off-peak, else normal.

    Comparisons are strict, so an hour on a quartile is normal, as is an
    hour with a null average.
    """
    everything = Window.partitionBy()
    q1 = F.percentile("avg_viewers", 0.25).over(everything)
    q3 = F.percentile("avg_viewers", 0.75).over(everything)
    category = (F.when(F.col("avg_viewers") > q3, F.lit(PEAK))
                 .when(F.col("avg_viewers") < q1, F.lit(OFF_PEAK))
                 .otherwise(F.lit(NORMAL)))
    return hourly.withColumn("category", category)


def band_summary(bands: DataFrame) -> DataFrame:
    """Two rows, peak and off-peak: their hours in order and mean of averages."""
    def band(name: str):
        inside = F.col("category") == name
        return (F.array_sort(F.collect_list(F.when(inside, F.col("hour_of_day")))),
                F.avg(F.when(inside, F.col("avg_viewers"))))
    peak_h, peak_m = band(PEAK)
    off_h, off_m = band(OFF_PEAK)
    one = bands.agg(peak_h.alias("peak_hours"), peak_m.alias("peak_mean"),
                    off_h.alias("off_hours"), off_m.alias("off_mean"))
    rows = F.array(
        F.struct(F.lit(PEAK).alias("category"), F.col("peak_hours").alias("hours"),
                 F.col("peak_mean").alias("mean_avg_viewers")),
        F.struct(F.lit(OFF_PEAK).alias("category"), F.col("off_hours").alias("hours"),
                 F.col("off_mean").alias("mean_avg_viewers")),
    )
    return one.select(F.inline(rows))


def hourly_histogram(hourly: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of the hourly averages from min to max, empty bins kept.

    Bins are closed below and open above, the last one closed above too;
    a constant input is widened by 0.5 each way.  No values, no rows.
    """
    values = hourly.where(F.col("avg_viewers").isNotNull())
    one = values.agg(F.min("avg_viewers").alias("lo0"), F.max("avg_viewers").alias("hi0"),
                     F.collect_list("avg_viewers").alias("xs"))
    one = one.where(F.col("lo0").isNotNull()).withColumns({
        "lo": F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")),
        "hi": F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")),
    }).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(k):
        return F.when(k == bins, F.col("hi")).otherwise(F.col("lo") + k.cast("double") * F.col("w"))

    def make_bin(k):
        low = F.when(k == 1, F.col("lo")).otherwise(edge(k - 1))
        high = edge(k)
        counted = F.size(F.filter("xs", lambda x: (x >= low) & ((x < high) | ((k == bins) & (x <= high)))))
        return F.struct(k.alias("bin"), low.alias("bin_low"), high.alias("bin_high"),
                        counted.cast("long").alias("hours"))

    return one.select(F.inline(F.transform(F.sequence(F.lit(1), F.lit(bins)), make_bin)))


def band_box_stats(bands: DataFrame) -> DataFrame:
    """Box-plot statistics of hourly averages per band with at least one value.

    Whiskers reach the furthest value within 1.5 IQR of the box but never
    inside it; values beyond the fences are outliers, in ascending order.
    """
    stats = (bands.where(F.col("avg_viewers").isNotNull())
                  .groupBy("category")
                  .agg(F.percentile("avg_viewers", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"),
                       F.collect_list("avg_viewers").alias("xs")))
    q1, med, q3 = (F.col("qs")[0], F.col("qs")[1], F.col("qs")[2])
    iqr = q3 - q1
    low_fence = q1 - 1.5 * iqr
    high_fence = q3 + 1.5 * iqr
    inside_low = F.array_min(F.filter("xs", lambda x: x >= low_fence))
    inside_high = F.array_max(F.filter("xs", lambda x: x <= high_fence))
    return stats.select(
        "category",
        q1.alias("q1"), med.alias("median"), q3.alias("q3"),
        F.least(inside_low, q1).alias("lower_whisker"),
        F.greatest(inside_high, q3).alias("upper_whisker"),
        F.array_sort(F.filter("xs", lambda x: (x < low_fence) | (x > high_fence))).alias("outliers"),
    )


def top_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hours with the highest average audience, earliest first on ties."""
    order = [F.desc_nulls_last("avg_viewers"), F.asc("hour_of_day")]
    return top_k(hourly, order, n).select("rank", "hour_of_day", "avg_viewers", "total_viewers", "stream_count")


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the largest average and the one with the largest total.

    Null measures are ignored and ties go to the earliest hour.
    """
    def best(measure: str):
        valid = F.col(measure).isNotNull()
        key = F.when(valid, F.struct(F.col(measure), -F.col("hour_of_day")))
        return F.max_by(F.when(valid, F.col("hour_of_day")), key), F.max(measure)
    avg_hour, avg_value = best("avg_viewers")
    total_hour, total_value = best("total_viewers")
    return hourly.agg(avg_hour.alias("peak_avg_hour"), avg_value.alias("peak_avg"),
                      total_hour.alias("peak_total_hour"), total_value.alias("peak_total"))


def lowest_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the smallest non-null average, earliest first on ties."""
    valid = F.col("avg_viewers").isNotNull()
    key = F.when(valid, F.struct(F.col("avg_viewers"), F.col("hour_of_day")))
    return hourly.agg(F.min_by(F.when(valid, F.col("hour_of_day")), key).alias("hour_of_day"),
                      F.min("avg_viewers").alias("avg_viewers"))


def hourly_labels(hourly: DataFrame) -> DataFrame:
    """Display labels: '7:00', and audiences as whole numbers with separators."""
    return hourly.select(
        "hour_of_day",
        vf.hour_label("hour_of_day").alias("hour_label"),
        vf.count_label("avg_viewers").alias("avg_label"),
        vf.count_label("total_viewers").alias("total_label"),
    )
