"""Streaming jobs equal their batch counterparts across batches, arrival orders and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import normalized
from viewscope.operators import history as hist
from viewscope.plans import etl, history
from viewscope.streaming import jobs


def split_table(source: str, folder: str, parts: int, sort_by: str | None = None, reverse: bool = False,
                start: int = 0, stop: int | None = None) -> str:
    """Write rows of a landed table as several files in ``folder`` (a landing in pieces)."""
    table = pq.read_table(source)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts)[start:stop]:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


@pytest.fixture()
def snapshots_path(sf_small):
    return os.path.join(sf_small, "stream_snapshots.parquet")


def test_hourly_viewers_across_batches_and_restart(spark, scratch, snapshots_path, sf_small):
    landing = f"{scratch}/landing"
    split_table(snapshots_path, landing, 4, sort_by="landed_at", stop=2)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.hourly_viewers(spark, landing, out, ck, max_files_per_trigger=1)
    split_table(snapshots_path, landing, 4, sort_by="landed_at", start=2)
    got = jobs.hourly_viewers(spark, landing, out, ck, max_files_per_trigger=1)
    again = jobs.hourly_viewers(spark, landing, out, ck, max_files_per_trigger=1)
    from pyspark.sql import functions as F
    rows = jobs.on_time(spark.read.parquet(snapshots_path))
    expected = (rows.groupBy(F.window("snapshot_ts", "1 hour").alias("w"))
                    .agg(F.count(F.lit(1)).alias("stream_count"), F.sum("viewer_count").alias("total_viewers"),
                         F.count_distinct("id").alias("broadcasts"))
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "stream_count", "total_viewers", "broadcasts"))
    same(got, expected)
    same(again, expected)


def test_upsert_history_in_any_order_equals_batch(spark, scratch, snapshots_path, sf_small):
    landing = split_table(snapshots_path, f"{scratch}/landing", 5, sort_by="landed_at", reverse=True)
    got = jobs.upsert_history(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=2)
    same(got, hist.latest_per_key(spark.read.parquet(snapshots_path)))


def test_snapshot_totals_count_late_rows(spark, scratch, snapshots_path, sf_small):
    landing = split_table(snapshots_path, f"{scratch}/landing", 4, sort_by="id")
    got = jobs.snapshot_totals(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    same(got, history.poll_totals(spark, sf_small))


def test_late_rows_split_keeps_every_row(spark, scratch, snapshots_path):
    landing = split_table(snapshots_path, f"{scratch}/landing", 3, sort_by="landed_at")
    late = jobs.late_rows(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    main = spark.read.parquet(f"{scratch}/out/main")
    assert late.count() + main.count() == spark.read.parquet(snapshots_path).count()
    assert late.where("lateness_seconds <= 7200").count() == 0


def test_sessions_across_batches(spark, scratch, snapshots_path):
    landing = split_table(snapshots_path, f"{scratch}/landing", 3, sort_by="landed_at")
    got = jobs.broadcaster_sessions(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    from pyspark.sql import functions as F
    rows = jobs.on_time(spark.read.parquet(snapshots_path)).where(F.col("user_id").isNotNull())
    presence = rows.groupBy("user_id", "snapshot_ts").agg(F.max("viewer_count").alias("peak_viewers"))
    same(got, jobs.sessions_from_presence(presence).select(*got.columns))


def test_session_gap_boundary(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    polls = [t0, t0 + dt.timedelta(minutes=15), t0 + dt.timedelta(minutes=60), t0 + dt.timedelta(minutes=104)]
    presence = spark.createDataFrame([("u", t, 1) for t in polls], "user_id string, snapshot_ts timestamp, peak_viewers long")
    sessions = sorted((r.session_start, r.polls) for r in jobs.sessions_from_presence(presence).collect())
    assert sessions == [(t0, 2), (polls[2], 2)]


def test_refresh_publishes_newest_snapshot_whatever_the_order(spark, scratch, sf_mid):
    pages_path = os.path.join(sf_mid, "stream_pages.parquet")
    landing = split_table(pages_path, f"{scratch}/landing", 5, sort_by="snapshot_ts", reverse=True)
    dim = spark.read.parquet(os.path.join(sf_mid, "game_dim.parquet"))
    catalog = spark.read.parquet(os.path.join(sf_mid, "game_catalog.parquet"))
    target, ck = f"{scratch}/out", f"{scratch}/ck"
    got = jobs.refresh_snapshot(spark, landing, dim, catalog, target, ck, max_files_per_trigger=1)
    same(got, etl.snapshot_etl(spark, sf_mid, target=f"{scratch}/batch"))
    again = jobs.refresh_snapshot(spark, landing, dim, catalog, target, ck, max_files_per_trigger=1)
    same(again, got)


def test_sessions_in_reverse_arrival_order(spark, scratch, sf_mid):
    source = os.path.join(sf_mid, "stream_snapshots.parquet")
    landing = split_table(source, f"{scratch}/landing", 6, sort_by="snapshot_ts", reverse=True)
    got = jobs.broadcaster_sessions(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    from pyspark.sql import functions as F
    rows = jobs.on_time(spark.read.parquet(source)).where(F.col("user_id").isNotNull())
    presence = rows.groupBy("user_id", "snapshot_ts").agg(F.max("viewer_count").alias("peak_viewers"))
    same(got, jobs.sessions_from_presence(presence).select(*got.columns))


def land(spark, folder, number, polls, delay=1):
    """One landed file of made-up polls by one user; each landed ``delay`` minutes after its poll."""
    import datetime as dt

    rows = [("b", "u", "77.0", t, t + dt.timedelta(minutes=delay), 5) for t in polls]
    schema = "id string, user_id string, game_id string, snapshot_ts timestamp, landed_at timestamp, viewer_count long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{number}")


def test_on_time_rows_count_in_any_order(spark, scratch):
    import datetime as dt

    polls = [dt.datetime(2024, 3, 1, 22, 0), dt.datetime(2024, 3, 1, 22, 15), dt.datetime(2024, 3, 1, 12, 0)]
    for i, poll in enumerate(polls):
        land(spark, f"{scratch}/landing", i, [poll] * (i + 1))
    hours = jobs.hourly_viewers(spark, f"{scratch}/landing/*", f"{scratch}/h", f"{scratch}/hc", max_files_per_trigger=1)
    assert sorted((r["window_start"], r["stream_count"], r["broadcasts"]) for r in hours.collect()) == [
        (polls[2], 3, 1), (polls[0], 3, 1)]
    sliding = jobs.sliding_game_totals(spark, f"{scratch}/landing/*", f"{scratch}/s", f"{scratch}/sc", max_files_per_trigger=1)
    assert sorted(r["stream_count"] for r in sliding.collect()) == [1, 2, 3, 3, 3, 3, 3, 3, 3]
    assert {r["game_id"] for r in sliding.collect()} == {"77"}


def test_a_later_poll_bridges_sessions_across_midnight_in_any_zone(spark, scratch, monkeypatch):
    import datetime as dt
    import time

    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        start = dt.datetime(2024, 3, 1, 15, 0)  # 23:00 UTC
        polls = [start + dt.timedelta(minutes=15 * i) for i in range(9)]
        land(spark, f"{scratch}/landing", 0, polls[:3] + polls[6:])
        run = lambda: jobs.broadcaster_sessions(spark, f"{scratch}/landing/*", f"{scratch}/o", f"{scratch}/c").collect()
        assert sorted(r["polls"] for r in run()) == [3, 3]
        land(spark, f"{scratch}/landing", 1, polls[3:6])
        assert [r["polls"] for r in run()] == [9]
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()


def test_only_late_rows_or_none_give_no_results(spark, scratch):
    import datetime as dt

    land(spark, f"{scratch}/landing", 0, [dt.datetime(2024, 3, 1, 12)], delay=200)
    for job, kept in ((jobs.hourly_viewers, 0), (jobs.sliding_game_totals, 0), (jobs.broadcaster_sessions, 0),
                      (jobs.late_rows, 1), (jobs.snapshot_totals, 1), (jobs.upsert_history, 1)):
        name = job.__name__
        assert job(spark, f"{scratch}/landing/*", f"{scratch}/{name}", f"{scratch}/{name}-c").count() == kept, name
    spark.read.parquet(f"{scratch}/landing/0").limit(0).write.parquet(f"{scratch}/empty")
    for job in (jobs.hourly_viewers, jobs.sliding_game_totals, jobs.broadcaster_sessions, jobs.late_rows,
                jobs.snapshot_totals, jobs.upsert_history):
        name = job.__name__
        assert job(spark, f"{scratch}/empty", f"{scratch}/{name}-e", f"{scratch}/{name}-ec").count() == 0, name


def test_a_run_touches_only_the_days_of_new_rows(spark, scratch):
    import datetime as dt

    from viewscope.sources.days import current_days

    start = dt.datetime(2024, 3, 1, 12)
    land(spark, f"{scratch}/landing", 0, [start + dt.timedelta(days=d) for d in range(5)])
    run = lambda: jobs.hourly_viewers(spark, f"{scratch}/landing/*", f"{scratch}/o", f"{scratch}/c")
    assert run().count() == 5
    before = current_days(spark, f"{scratch}/o")
    land(spark, f"{scratch}/landing", 1, [start + dt.timedelta(days=3)])
    assert sorted(r["stream_count"] for r in run().collect()) == [1, 1, 1, 1, 2]
    after = current_days(spark, f"{scratch}/o")
    assert [d for d in after if after[d] != before[d]] == ["2024-03-04"]


def test_a_failed_update_leaves_the_days_as_they_were_and_a_repeated_one_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    from viewscope.sources.days import read_days, update_days

    schema = "at timestamp, n long"
    rows = spark.createDataFrame([(None, 1)], schema).unionByName(spark.sql("SELECT timestamp'2024-03-01' AS at, 2L AS n"))
    add = lambda frame: frame.groupBy("at").agg(F.sum("n").alias("n"))
    total = lambda: sorted(r["n"] for r in read_days(spark, scratch, schema).collect())
    for _ in range(2):
        update_days(rows, scratch, schema, "at", add, name="first")
        assert total() == [1, 2]
    with pytest.raises(Exception, match="broken"):
        update_days(rows, scratch, schema, "at", lambda f: add(f).withColumn("n", F.raise_error(F.lit("broken")).cast("long")), name="second")
    assert total() == [1, 2]
    update_days(rows, scratch, schema, "at", add, name="second")
    assert total() == [2, 4]


@pytest.mark.parametrize("files_per_batch", [1, None])
@pytest.mark.parametrize("empty_first", [True, False])
def test_refresh_passes_over_a_newer_snapshot_without_rows(spark, scratch, files_per_batch, empty_first):
    import datetime as dt
    import time

    from tests.landing import element, games_frame, page, pages_frame

    filled, empty = page(dt.datetime(2024, 3, 1, 10), "en", 0, [element("1")]), page(dt.datetime(2024, 3, 1, 11), "en", 0, [])
    for i, row in enumerate([empty, filled] if empty_first else [filled, empty]):
        pages_frame(spark, [row]).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        time.sleep(0.01)
    games = games_frame(spark, [("10", "Alpha")])
    rows = jobs.refresh_snapshot(spark, f"{scratch}/landing/*", games, games, f"{scratch}/o", f"{scratch}/c", files_per_batch)
    assert [r["id"] for r in rows.collect()] == ["1"]
