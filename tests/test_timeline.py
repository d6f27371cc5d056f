"""Histories, missed polls, game moves, audience cubes, forecasts and daily runs on small made-up landings."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.landing import UTC, element, games_frame, page, pages_frame, snapshot_row, snapshots_frame, write_landing
from viewscope.operators import forecast as fc
from viewscope.operators import timeline as tl
from viewscope.plans import daily, games, hours, insights, week

NOON = dt.datetime(2024, 3, 1, 12, 0)


def minutes(n: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=n)


def test_missed_polls_lie_on_a_line(spark):
    polls = spark.createDataFrame(
        [("a", NOON, 100), ("a", minutes(15), None), ("a", minutes(45), 400), ("a", minutes(55), 10), ("b", NOON, None)],
        "id string, snapshot_ts timestamp, viewer_count long")
    got = tl.fill_missed_polls(polls).orderBy("snapshot_ts").collect()
    assert [(r["id"], r["snapshot_ts"], r["viewers"], r["estimated"]) for r in got] == [
        ("a", NOON, 100.0, False), ("a", minutes(15), 200.0, True), ("a", minutes(30), 300.0, True),
        ("a", minutes(45), 400.0, False), ("a", minutes(55), 10.0, False)]


def test_moves_follow_the_order_of_broadcasts(spark):
    rows = snapshots_frame(spark, [
        snapshot_row(user_id="u", id="1", game_id="10.0"), snapshot_row(user_id="u", id="1", game_id="10.0"),
        snapshot_row(user_id="u", id="2", game_id="20"), snapshot_row(user_id="u", id="3", game_id=None, snapshot_ts=minutes(15)),
        snapshot_row(user_id="u", id="4", game_id="10", snapshot_ts=minutes(30)),
        snapshot_row(user_id="v", id="5", game_id="10"), snapshot_row(user_id="v", id="6", game_id="10", snapshot_ts=minutes(15))])
    got = {tuple(r) for r in tl.game_moves(rows).collect()}
    assert got == {("10", "20", 1, 1, 0.5), ("20", "10", 1, 1, 1.0), ("10", "10", 1, 1, 0.5)}


def test_sightings_of_all_landings_merge(spark):
    flat = snapshots_frame(spark, [snapshot_row(id="1", viewer_count=5, language=""), snapshot_row(id="1", viewer_count=9, game_id="nan"),
                                   snapshot_row(id="")])
    other = snapshots_frame(spark, [snapshot_row(id="1", viewer_count=None, user_id="a", language="de")])
    merged = tl.merge_sightings(tl.sightings(flat, "flat").unionByName(tl.sightings(other, "csv"))).collect()
    assert [(r["id"], r["user_id"], r["game_id"], r["language"], r["viewer_count"], r["copies"], r["sources"]) for r in merged] == [
        ("1", "a", "10", "de", 9, 3, ["csv", "flat"])]


def test_cube_keeps_unknown_values_apart_from_subtotals(spark, scratch):
    data_dir = write_landing(scratch, game_dim=games_frame(spark, [("10", "Alpha")]), stream_snapshots=snapshots_frame(spark, [
        snapshot_row(id="1", viewer_count=10), snapshot_row(id="1", viewer_count=30, snapshot_ts=minutes(15)),
        snapshot_row(id="2", game_name=None, language=None, viewer_count=None, started_at="soon")]))
    cube = {tuple(r[:6]): tuple(r[6:]) for r in insights.audience_cube(spark, data_dir).collect()}
    assert cube[False, False, False, None, None, None] == (3, 2, 20.0, 40, 30)
    assert cube[False, True, False, None, None, None] == (1, 1, None, None, None)
    assert cube[False, False, True, None, None, None] == (1, 1, None, None, None)
    assert cube[True, True, True, "Alpha", "en", 10] == (2, 1, 20.0, 40, 30)
    assert len(cube) == 1 + 7 * 2


def activity(spark, days: int, level=lambda day, hour: 10 * hour):
    first = 19_000 * 24
    return spark.createDataFrame([(first + 24 * d + hr, level(d, hr)) for d in range(days) for hr in range(24)], "hour_no long, activity long")


def test_forecasts_keep_the_daily_rhythm(spark):
    weeks = fc.forecast_weeks(activity(spark, 21))
    rows = weeks.orderBy("hour_start").collect()
    assert len(rows) == 336 and all(r["forecast"] == 10 * (i % 24) for i, r in enumerate(rows))
    assert [r["actual"] is None for r in rows] == [False] * 168 + [True] * 168
    assert tuple(fc.forecast_errors(weeks).first()) == (168, 0.0, 60.0)


def test_test_week_forecasts_ignore_the_test_week(spark):
    changed = fc.forecast_weeks(activity(spark, 21, lambda day, hour: 10 * hour if day < 14 else 7)).orderBy("hour_start").collect()
    assert [r["forecast"] for r in changed[:168]] == [10 * (i % 24) for i in range(168)]


def test_short_and_empty_histories(spark):
    rows = fc.forecast_weeks(activity(spark, 3)).orderBy("hour_start").collect()
    assert len(rows) == 336 and all(r["forecast"] is None for r in rows[:168])
    assert [r["forecast"] for r in rows[168:192]] == [10 * hr for hr in range(24)]
    assert fc.forecast_weeks(activity(spark, 0)).count() == 0


@pytest.fixture()
def pages_dir(spark, scratch):
    elements = [element(str(i), viewer_count=i, language="en" if i % 2 else "de") for i in range(12)]
    pages = [page(NOON.replace(tzinfo=UTC), None, 1, elements[:6]), page(NOON.replace(tzinfo=UTC), None, 2, elements[6:])]
    return write_landing(f"{scratch}/landing", stream_pages=pages_frame(spark, pages), game_dim=games_frame(spark, [("10", "Alpha")]),
                         game_catalog=games_frame(spark, [("10", "Alpha")]))


def test_a_run_reports_from_the_table_it_published(spark, pages_dir, scratch):
    target = f"{scratch}/streams"
    got = daily.run_and_report(spark, pages_dir, langs="en", target=target).collect()
    assert [tuple(r) for r in got if r["report"] == "top_games"] == [("top_games", 1, "Alpha", None, 6, 6.0, 36, 11)]
    assert [(r["position"], r["label"], r["category"]) for r in got if r["report"] == "peak_hours"] == [(10, "10", "Normal Hours")]
    assert sorted(r["position"] for r in got if r["report"] == "weekend") == list(range(1, 8))
    assert games.top_games_report(spark, pages_dir, table_path=target).first()["total_viewers"] == 36
    assert hours.peak_hours_report(spark, pages_dir, table_path=target).first()["hour_of_day"] == 10
    assert week.weekend_report(spark, pages_dir, table_path=target).where("day_no = 5").first()["stream_count"] == 6
    # A run that finds nothing leaves the table as it was.
    assert sorted(map(str, daily.run_and_report(spark, pages_dir, langs="fr", target=target).collect())) == sorted(map(str, got))
    assert daily.run_and_report(spark, pages_dir, langs="fr").count() == 0
    one_page = daily.run_and_report(spark, pages_dir, max_pages=1).where("report = 'top_games'").first()
    assert one_page["stream_count"] == 6 and one_page["max_viewers"] == 5
