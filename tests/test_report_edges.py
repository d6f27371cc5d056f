"""Report rules on small hand-built tables: thresholds, re-ranking, bands, week spine."""

from __future__ import annotations

import pytest

from tests.landing import snapshot_row, snapshots_frame
from viewscope.operators import game_report as gr
from viewscope.operators import hours as h
from viewscope.operators import week as wk
from viewscope.operators.calendar import timed_rows


@pytest.fixture()
def game_rows(spark):
    rows = []
    for g in range(1, 19):
        count = {1: 200, 3: 40, 18: 4}.get(g, 5)
        rows += [(f"G{g:02d}", 100 * g)] * count
    rows += [("Unknown", 99999)] * 5
    return spark.createDataFrame(rows, "game_name string, viewer_count long")


def test_top_games_threshold_and_order(game_rows):
    top = gr.top_games(gr.game_stats(game_rows)).orderBy("rank").collect()
    assert [r.game_name for r in top] == [f"G{g:02d}" for g in range(17, 2, -1)]
    assert [r.rank for r in top] == list(range(1, 16))


def test_top_games_by_total_only_reranks_the_top(game_rows):
    top = gr.top_games(gr.game_stats(game_rows))
    by_total = gr.top_games_by_total(top).orderBy("total_rank").collect()
    assert [r.game_name for r in by_total] == ["G03"] + [f"G{g:02d}" for g in range(17, 8, -1)]
    assert by_total[0].total_viewers == 12000 and by_total[0].avg_rank == 15


def test_top_games_summary_is_unweighted(game_rows):
    row = gr.top_games_summary(gr.top_games(gr.game_stats(game_rows))).first()
    assert (row.games, row.total_streams, row.total_viewers) == (15, 110, 85500)
    assert row.mean_avg_viewers == pytest.approx(1000.0)
    assert (row.leading_game, row.leading_avg) == ("G17", 1700.0)


def test_top_games_summary_with_no_games(spark):
    empty = spark.createDataFrame([], "game_name string, viewer_count long")
    row = gr.top_games_summary(gr.top_games(gr.game_stats(empty))).first()
    assert tuple(row) == (0, 0, 0, None, None, None)


def test_ties_break_by_name(spark):
    rows = [("b", 10)] * 5 + [("a", 10)] * 5 + [("c", None)] * 5
    top = gr.top_games(gr.game_stats(spark.createDataFrame(rows, "game_name string, viewer_count long")))
    assert [r.game_name for r in top.orderBy("rank").collect()] == ["a", "b", "c"]


@pytest.fixture()
def hourly(spark):
    values = {0: [10], 1: [20], 2: [30], 3: [40], 4: [50, 50, 50], 5: [60], 6: [70], 7: [90], 8: [90]}
    rows = [(hour, v) for hour, vs in values.items() for v in vs]
    timed = spark.createDataFrame(rows, "hour_of_day int, viewer_count long")
    return h.hourly_stats(timed)


def test_quartile_bands(hourly):
    q = h.hourly_quartiles(hourly).first()
    assert (q.q1, q.q3) == (30.0, 70.0)
    bands = {r.category: (r.hours, r.mean_avg_viewers) for r in h.band_summary(h.hour_bands(hourly)).collect()}
    assert bands == {"Peak Hours": ([7, 8], 90.0), "Off-Peak Hours": ([0, 1], 15.0)}


def test_peak_and_lowest_hours(hourly):
    p = h.peak_hour(hourly).first()
    assert (p.peak_avg_hour, p.peak_avg, p.peak_total_hour, p.peak_total) == (7, 90.0, 4, 150)
    low = h.lowest_hour(hourly).first()
    assert (low.hour_of_day, low.avg_viewers) == (0, 10.0)


def test_histogram_bins(hourly):
    bins = {r.bin: r.hours for r in h.hourly_histogram(hourly).collect()}
    assert len(bins) == 20 and sum(bins.values()) == 9
    assert {b for b, n in bins.items() if n} == {1, 3, 6, 8, 11, 13, 16, 20}
    assert bins[20] == 2


def test_histogram_of_one_value_is_widened(spark):
    hourly = spark.createDataFrame([(3, 5.0)], "hour_of_day int, avg_viewers double")
    rows = h.hourly_histogram(hourly, bins=4).orderBy("bin").collect()
    assert rows[0].bin_low == 4.5 and rows[-1].bin_high == 5.5
    assert sum(r.hours for r in rows) == 1


def test_box_stats(spark, hourly):
    normal = {r.category: r for r in h.band_box_stats(h.hour_bands(hourly)).collect()}["Normal Hours"]
    assert (normal.q1, normal.median, normal.q3, normal.lower_whisker, normal.upper_whisker) == (40, 50, 60, 30, 70)
    skewed = spark.createDataFrame([(i, float(v), "X") for i, v in enumerate([1, 1, 1, 100])],
                                   "hour_of_day int, avg_viewers double, category string")
    box = h.band_box_stats(skewed).first()
    assert (box.q3, box.upper_whisker, box.outliers) == (25.75, 25.75, [100.0])


def test_hour_with_null_average_is_normal(spark):
    timed = spark.createDataFrame([(0, None), (1, 10), (2, 20), (3, 30)], "hour_of_day int, viewer_count long")
    cats = {r.hour_of_day: r.category for r in h.hour_bands(h.hourly_stats(timed)).collect()}
    assert cats[0] == "Normal Hours"


def week_rows(spark, days):
    starts = {"Monday": "2024-01-01", "Tuesday": "2024-01-02", "Saturday": "2024-01-06", "Sunday": "2024-01-07"}
    rows = [snapshot_row(started_at=f"{starts[d]}T12:00:00Z", viewer_count=v) for d, v in days]
    return timed_rows(snapshots_frame(spark, rows))


def test_week_lift_and_best_days(spark):
    daily = wk.daily_stats(week_rows(spark, [("Monday", 100)] * 3 + [("Tuesday", 300), ("Saturday", 400),
                                                                     ("Sunday", 100), ("Sunday", 100)]))
    lift = wk.weekend_lift(daily).first()
    assert lift.lift_pct == pytest.approx(25.0) and lift.lift_label == "+25.0%"
    summary = {r.day_type: tuple(r)[1:] for r in wk.day_type_summary(daily).collect()}
    assert summary == {"Weekday": (200.0, 600, 4), "Weekend": (250.0, 600, 3)}
    best = {r.day_type: (r.best_day, r.worst_day) for r in wk.best_worst_days(daily).collect()}
    assert best == {"Weekday": ("Tuesday", "Monday"), "Weekend": ("Saturday", "Sunday")}
    week = wk.complete_week(daily).orderBy("day_no").collect()
    assert [r.weekday for r in week][2:5] == ["Wednesday", "Thursday", "Friday"]
    assert all(r.day_type is None and r.stream_count is None for r in week[2:5])


def test_week_without_weekend_rows(spark):
    daily = wk.daily_stats(week_rows(spark, [("Monday", 100), ("Tuesday", 300)]))
    assert wk.weekend_lift(daily).first().lift_pct is None
    best = {r.day_type: r for r in wk.best_worst_days(daily).collect()}
    assert best["Weekend"].best_day is None and best["Weekend"].worst_avg is None
    summary = {r.day_type: r for r in wk.day_type_summary(daily).collect()}
    assert (summary["Weekend"].mean_daily_avg, summary["Weekend"].stream_count) == (None, 0)


def test_zero_weekday_average_gives_null_lift(spark):
    daily = wk.daily_stats(week_rows(spark, [("Monday", 0), ("Saturday", 10)]))
    assert wk.weekend_lift(daily).first().lift_label is None


def test_day_type_filter_breakdown_and_order(spark):
    daily = wk.daily_stats(week_rows(spark, [("Sunday", 100), ("Monday", 100), ("Saturday", 400)]))
    assert sorted(r.weekday for r in wk.filter_day_type(daily, True).collect()) == ["Saturday", "Sunday"]
    assert [r.weekday for r in wk.filter_day_type(daily, False).collect()] == ["Monday"]
    assert [r.weekday for r in wk.order_weekdays(daily).collect()] == ["Monday", "Saturday", "Sunday"]
    breakdown = wk.day_breakdown(daily).orderBy("day_no").collect()
    assert len(breakdown) == 7 and breakdown[5].day_type == "Weekend" and breakdown[1].day_type is None


def test_previous_count_crosses_day_buckets(spark):
    import datetime as dt
    from viewscope.operators.history import previous_count
    t = dt.datetime(2024, 3, 1, 23, 30)
    rows = [("a", t, 1), ("a", t + dt.timedelta(minutes=15), 2), ("a", t + dt.timedelta(minutes=45), 3),
            ("a", t + dt.timedelta(days=3), 4), ("b", t + dt.timedelta(minutes=45), 9)]
    df = spark.createDataFrame(rows, "id string, snapshot_ts timestamp, viewer_count long")
    got = sorted((r.id, r.viewer_count, r.prev_count) for r in previous_count(df).collect())
    assert got == [("a", 1, None), ("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 9, None)]


def test_title_words_use_the_simple_lower_case(spark, tmp_path):
    from viewscope.plans import insights

    rows = [("1", "İstanbul İstanbul ON"), ("2", "istanbul")]
    spark.createDataFrame(rows, "id string, title string").write.parquet(f"{tmp_path}/stream_snapshots.parquet")
    found = {r.word: (r.stream_count, r.broadcasts) for r in insights.title_keyword_counts(spark, str(tmp_path)).collect()}
    assert found == {"istanbul": (2, 2), "on": (1, 1)}
