"""Approximate aggregates against brute force, and the shape of the physical plans."""

from __future__ import annotations

import math

import duckdb
import pytest

from viewscope.plans import etl, games, insights

from tests.compare import TABLES


def exact(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_distinct_broadcasters_estimate(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    truth = dict(exact(data_dir, """
        SELECT regexp_replace(game_id, '\\.0$', ''), count(DISTINCT user_id) FROM stream_snapshots
        WHERE regexp_replace(game_id, '\\.0$', '') NOT IN ('', 'nan') GROUP BY 1"""))
    got = {r.game_id: r.broadcasters_est for r in insights.approx_distinct_broadcasters_by_game(spark, data_dir).collect()}
    assert set(got) == set(truth)
    for key, count in truth.items():
        if count < 100:
            assert got[key] == count
        else:
            assert abs(got[key] - count) <= 0.05 * count


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_viewer_quantiles_are_observed_values_near_the_rank(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    named = games.game_stats(spark, data_dir)
    from viewscope.plans.common import named_broadcasts
    values = {}
    for r in named_broadcasts(spark, data_dir).where("viewer_count IS NOT NULL AND game_name <> 'Unknown'").collect():
        values.setdefault(r.game_name, []).append(r.viewer_count)
    rows = insights.approx_viewer_quantiles_by_game(spark, data_dir).collect()
    assert {r.game_name for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.game_name])
        n = len(xs)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.game_name, q, v)
    assert named.count() >= len(rows)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, sf_mid):
    for df in [games.top_games_report(spark, sf_mid), etl.add_calendar(spark, sf_mid),
               insights.tag_cooccurrence(spark, sf_mid), etl.read_stream_csv(spark, sf_mid)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf_mid):
    text = plan_text(etl.filter_languages(spark, sf_mid, "en, de"))
    assert "PushedFilters: [In(language, [de,en])]" in text
    scan = plan_text(games.top_games_report(spark, sf_mid))
    read_schema = scan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<game_name:string,viewer_count:bigint>"


def test_snapshot_filter_reaches_the_scan(spark, sf_mid):
    from viewscope.sources import landing
    pages = landing.stream_pages(spark, sf_mid)
    latest = pages.agg({"snapshot_ts": "max"}).first()[0]
    from pyspark.sql import functions as F
    text = plan_text(pages.where(F.col("snapshot_ts") == F.lit(latest)))
    assert "EqualTo(snapshot_ts" in text


def test_merges_add_files_and_leave_stored_files_alone(spark, sf_small, scratch):
    import os

    from viewscope.operators import history as hist

    target = f"{scratch}/history"
    rows = spark.read.parquet(f"{sf_small}/stream_snapshots.parquet").repartition(8, "id")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}
    hist.merge_history(spark, target, rows.select(*hist.HISTORY_COLUMNS))
    first = files()
    days = len({os.path.dirname(f) for f in first if "day=" in f})
    assert len(first) <= days + 8 + 1  # one per day and task at most, and a log entry
    hist.merge_history(spark, target, rows.select(*hist.HISTORY_COLUMNS))
    assert first < files()
    assert hist.read_history(spark, target).count() == hist.latest_per_key(rows).count()


def test_a_failed_merge_leaves_the_stored_rows(spark, scratch):
    import datetime as dt

    import pytest
    from pyspark.sql import functions as F

    from viewscope.operators import history as hist

    target, poll = f"{scratch}/history", dt.datetime(2024, 3, 1, 12)
    old = spark.createDataFrame([(poll, "a", poll, 5, "g")], hist.HISTORY_SCHEMA)
    new = old.withColumns({"landed_at": F.expr("landed_at + INTERVAL 1 HOUR"), "viewer_count": F.lit(7).cast("long")})
    hist.merge_history(spark, target, old)
    with pytest.raises(Exception):
        hist.merge_history(spark, target, new.withColumn("viewer_count", F.raise_error(F.lit("broken")).cast("long")))
    assert [r["viewer_count"] for r in hist.read_history(spark, target).collect()] == [5]
    hist.merge_history(spark, target, new)
    assert [r["viewer_count"] for r in hist.read_history(spark, target).collect()] == [7]
