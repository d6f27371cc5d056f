"""Matching on time and size, and comparisons of versions, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.landing import games_frame, snapshot_row, snapshots_frame, write_landing
from viewscope.operators import history as hist
from viewscope.plans import history

T0 = dt.datetime(2024, 3, 1, 12)


def after(**delta):
    return T0 + dt.timedelta(**delta)


@pytest.fixture()
def three_polls(spark, scratch):
    at = lambda i, **x: snapshot_row(snapshot_ts=after(minutes=15 * i), **x)
    rows = [at(0, id="1"), at(0, id="1"), at(0, id="2"), at(1, id="1"), at(1, id="2", viewer_count=5), at(1, id="3", tags=None),
            at(2, id="3", tags=None), at(2, id="3", title="new")]
    games = games_frame(spark, [("10", "Alpha")])
    return write_landing(scratch, stream_snapshots=snapshots_frame(spark, rows), game_dim=games, game_catalog=games)


def test_day_totals_grow_as_rows_land(spark, scratch):
    row = lambda id_, viewers, days: snapshot_row(id=id_, viewer_count=viewers, snapshot_ts=T0, landed_at=after(days=days))
    rows = [row("a", 10, 0), row("a", 10, 0), row("b", None, 0), row("a", 7, 1), row("b", 20, 2), row("a", 15, 2), row("c", 5, 2),
            snapshot_row(id="a", viewer_count=None, snapshot_ts=after(days=1), landed_at=after(days=1))]
    write_landing(scratch, stream_snapshots=snapshots_frame(spark, rows))
    found = history.daily_totals_as_known(spark, scratch).orderBy("day", "known_on").collect()
    assert [(r["day"].day, r["known_on"].day, r["broadcasts"], r["total_viewers"], r["share"]) for r in found] == [
        (1, 1, 2, 10, 0.25), (1, 2, 2, 10, 0.25), (1, 3, 3, 40, 1.0), (2, 2, 1, 0, None)]


def test_churn_with_gaps_copies_and_polls_without_broadcasts(spark, scratch):
    at = lambda i: None if i is None else after(minutes=15 * i)
    seen = [(0, "a"), (0, "a"), (0, "b"), (1, "a"), (1, "c"), (1, None), (2, None), (2, None), (3, "a"), (3, "b"), (3, "b"), (None, "a"),
            (100, "a"), (100, "b")]
    rows = spark.createDataFrame([(at(i), id_) for i, id_ in seen], "snapshot_ts timestamp, id string")
    churn = hist.snapshot_churn(rows)
    assert sorted(map(tuple, churn.collect())) == [
        (at(1), at(0), 2, 1, 1, 1), (at(2), at(1), 0, 0, 2, 0), (at(3), at(2), 2, 2, 0, 0), (at(100), at(3), 2, 0, 0, 2)]
    assert hist.snapshot_churn(rows.limit(0)).count() == 0


def test_churn_shuffles_broadcasts_once(spark):
    def shuffles(node):
        found = [node] if node.nodeName() == "Exchange" else []
        return found + [x for i in range(node.children().size()) for x in shuffles(node.children().apply(i))]

    rows = spark.createDataFrame([(T0, "a")], "snapshot_ts timestamp, id string")
    plan = hist.snapshot_churn(rows)._jdf.queryExecution().executedPlan().initialPlan()
    assert sum("id#" in x.output().toString() for x in shuffles(plan)) == 1
