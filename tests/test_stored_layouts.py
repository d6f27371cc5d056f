"""Tables stored for lookups, in order, and as versions that expire."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from viewscope.operators.running import running_totals, store_in_order
from viewscope.plans import etl


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookup") / "table")
    etl.find_broadcasts(spark, os.path.join(data_root, "sf0.01"), table_path=path, files=256)
    return path


def read_share(path, column, low, high) -> float:
    """Share of rows in row groups whose statistics admit a value from ``low`` to ``high``."""
    needed = total = 0
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == column).statistics
            total += group.num_rows
            if stats is not None and stats.has_min_max and stats.min <= high and stats.max >= low:
                needed += group.num_rows
    return needed / total


def test_a_filter_on_any_column_skips_most_rows(spark, stored):
    rows = spark.read.parquet(stored)
    typical = rows.where("started_at IS NOT NULL AND game_id IS NOT NULL").orderBy("id").first()
    start = typical["started_at"].replace(tzinfo=dt.timezone.utc)
    assert read_share(stored, "started_at", start, start + dt.timedelta(hours=6)) < 0.4
    assert read_share(stored, "hour_of_day", typical["hour_of_day"], typical["hour_of_day"]) < 0.4
    rare = {c: rows.where(f"{c} IS NOT NULL").groupBy(c).count().orderBy("count", c).first()[0] for c in ("game_id", "language")}
    for column, value in rare.items():
        assert read_share(stored, column, value, value) < 0.4, column


def test_lookups_equal_plain_filters(spark, stored, sf_mid):
    rows = spark.read.parquet(stored)
    some = rows.where("game_id IS NOT NULL AND started_at IS NOT NULL").orderBy("id", "snapshot_ts").first()
    find = lambda **x: etl.find_broadcasts(spark, "no landing is read", table_path=stored, **x)
    cases = [({}, "hour_of_day = 20"), ({"game_id": some["game_id"] + ".0"}, f"game_id = '{some['game_id']}'"), ({"language": "en"}, "language = 'en'"),
             ({"language": "en", "hour_of_day": 3}, "language = 'en' AND hour_of_day = 3"),
             ({"started_from": "2024-03-02T00:00:00Z", "started_to": "2024-03-02T06:00:00Z"},
              "started_at >= timestamp'2024-03-02 00:00:00' AND started_at < timestamp'2024-03-02 06:00:00'")]
    for given, condition in cases:
        assert normalized(find(**given).collect()) == normalized(rows.where(condition).collect()), condition
    assert rows.count() == spark.read.parquet(f"{sf_mid}/stream_snapshots.parquet").count()
    assert "PushedFilters: [IsNotNull(language), EqualTo(language,en)]" in find(language="en")._jdf.queryExecution().toString()


def test_running_totals_over_many_parts(spark, scratch):
    order = [F.desc("v"), F.asc("k")]
    stored = store_in_order(spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v")), order, f"{scratch}/t", parts=8)
    assert stored.select("part").distinct().count() > 1
    total, expected = 0, []
    for i, (v, k) in enumerate(sorted(((k % 7, k) for k in range(1000)), key=lambda x: (-x[0], x[1]))):
        total += v
        expected.append((i + 1, k, total))
    found = running_totals(stored, order, "v").orderBy("position").collect()
    assert [(r["position"], r["k"], r["running"]) for r in found] == expected and found[0]["all"] == total
