"""Game keys, dimension gaps, backfill, merge and the table-wide name rule."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.landing import games_frame, snapshot_row, snapshots_frame
from viewscope.operators import games as g


@pytest.fixture()
def name_case(spark):
    dim = games_frame(spark, [("10", "Alpha"), ("10", "Alpha")])
    catalog = games_frame(spark, [("10", "Renamed"), ("20", "Beta"), ("40", "Unused")])
    return dim, catalog


def facts(spark, names):
    keys = ["10.0", "20", "30", None]
    return g.with_clean_game_id(snapshots_frame(spark, [
        snapshot_row(id=str(i), game_id=k, game_name=n) for i, (k, n) in enumerate(zip(keys, names))]))


def test_missing_and_backfill(spark, name_case):
    dim, catalog = name_case
    rows = facts(spark, [None] * 4)
    clean_dim = g.clean_games(dim)
    assert sorted(r.game_id for r in g.missing_game_ids(rows, clean_dim).collect()) == ["20", "30"]
    extended = g.backfill_games(rows, clean_dim, g.clean_games(catalog))
    assert sorted(tuple(r) for r in extended.collect()) == [("10", "Alpha"), ("20", "Beta")]


@pytest.mark.parametrize("names, expected", [
    ([None, None, None, None], ["Alpha", "Beta", "Unknown", "Unknown"]),
    (["", None, "", None], ["Alpha", "Beta", "Unknown", "Unknown"]),
    (["Own", None, None, None], ["Own", "Unknown", "Unknown", "Unknown"]),
])
def test_name_rule_is_decided_per_table(spark, name_case, names, expected):
    dim, catalog = name_case
    lookup = g.naming_dimension(g.clean_games(dim), g.clean_games(catalog))
    named = g.assign_game_names(facts(spark, names), lookup).orderBy("id")
    assert [r.game_name for r in named.collect()] == expected
    assert named.count() == 4


def test_name_rule_without_name_column(spark, name_case):
    dim, catalog = name_case
    rows = facts(spark, [None] * 4).drop("game_name")
    lookup = g.naming_dimension(g.clean_games(dim), g.clean_games(catalog))
    named = g.assign_game_names(rows, lookup).orderBy("id")
    assert [r.game_name for r in named.collect()] == ["Alpha", "Beta", "Unknown", "Unknown"]


def test_missing_game_id_column_fails_naming_it(spark):
    rows = snapshots_frame(spark, [snapshot_row()]).drop("game_id")
    with pytest.raises(ValueError, match="game_id"):
        g.with_clean_game_id(rows)


def test_dimension_keeps_smallest_name_and_drops_blank_keys(spark):
    dim = games_frame(spark, [("10", "beta"), ("10.0", "Beta"), ("", "Empty"), ("20", "Zed ")])
    assert sorted(tuple(r) for r in g.clean_games(dim).collect()) == [("10", "Beta"), ("20", "Zed ")]


def test_merge_prefers_existing_rows_and_is_idempotent(spark):
    existing = games_frame(spark, [("10", "Alpha", None), ("10", "Alpha", "b.png"), ("30", "Gamma")])
    new = games_frame(spark, [("10", "Other", "x.png"), ("20", "Beta", None), ("20.0", "Beta", "a.png")])
    merged = g.merge_game_rows(existing, new)
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows == [("10", "Alpha", "b.png"), ("20", "Beta", "a.png"), ("30", "Gamma", None)]
    again = g.merge_game_rows(merged, new)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_names_are_decided_unit_by_unit(spark):
    # Poll 1 has a name of its own, poll 2 has none, and two rows have no poll.
    rows = [(1, "10", "Own"), (1, "10", None), (1, "10", None), (2, "10", ""), (2, "10", ""), (2, "77", None), (2, None, None),
            (None, "10", "Own"), (None, "77", "Own")]
    facts = spark.createDataFrame(rows, "poll int, game_id string, game_name string")
    names = spark.createDataFrame([("10", "Alpha")], "game_id string, game_name string")
    named = g.assign_game_names_per_unit(facts, names, "poll")
    assert named.columns == facts.columns
    assert Counter(map(tuple, named.collect())) == Counter([
        (1, "10", "Own"), (1, "10", "Unknown"), (1, "10", "Unknown"), (2, "10", "Alpha"), (2, "10", "Alpha"), (2, "77", "Unknown"),
        (2, None, "Unknown"), (None, "10", "Alpha"), (None, "77", "Unknown")])
