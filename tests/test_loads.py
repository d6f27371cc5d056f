"""Publishing and loading: versions switch whole, empty snapshots change nothing, round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.landing import element, games_frame, page, pages_frame, snapshot_row, snapshots_frame, write_landing
from viewscope.plans import etl
from viewscope.schema import SNAPSHOT_COLUMNS
from viewscope.sources.extract_csv import read_processed_csv, write_processed_csv
from viewscope.sources.tables import read_published, replace_table

A = dt.datetime(2024, 3, 1, 12, 0)
B = dt.datetime(2024, 3, 1, 12, 15)


@pytest.fixture()
def dims(spark):
    return games_frame(spark, [("10", "Alpha")]), games_frame(spark, [("20", "Beta")])


def test_later_snapshot_replaces_earlier_and_empty_changes_nothing(spark, scratch, dims):
    dim, catalog = dims
    pages = pages_frame(spark, [
        page(A, None, 0, [element("a1"), element("a2")], cursor=None),
        page(B, None, 0, [element("b1", game_name=None)], cursor=None),
        page(B + dt.timedelta(minutes=15), None, 0, [], cursor=None),
    ])
    target = f"{scratch}/streams"
    first = etl.load_snapshot(spark, pages, dim, catalog, target, snapshot_ts=A)
    assert first.published and first.counts == {"raw_streams": 2, "games": 1, "processed": 2, "loaded": 2}
    second = etl.load_snapshot(spark, pages, dim, catalog, target, snapshot_ts=B)
    published = read_published(spark, target)
    assert sorted(r.id for r in published.collect()) == ["b1"]
    assert published.first().game_name == "Alpha"
    empty = etl.load_snapshot(spark, pages, dim, catalog, target)
    assert not empty.published and empty.counts["processed"] == 0 and empty.counts["loaded"] == 1
    assert sorted(r.id for r in read_published(spark, target).collect()) == ["b1"]
    assert second.rows.columns == SNAPSHOT_COLUMNS


def test_language_filter_trims_items(spark, scratch, dims):
    dim, catalog = dims
    pages = pages_frame(spark, [page(A, None, 0, [element("1", language="en"), element("2", language="de"),
                                                  element("3", language=None)], cursor=None)])
    result = etl.load_snapshot(spark, pages, dim, catalog, f"{scratch}/t", langs=" en , ,fr")
    assert [r.id for r in result.rows.collect()] == ["1"]
    everything = etl.load_snapshot(spark, pages, dim, catalog, f"{scratch}/u", langs=" , ")
    assert everything.rows.count() == 3


def test_replace_table_leaves_only_the_new_rows(spark, scratch):
    name = "streams_replace_test"
    first = spark.createDataFrame([("a", 1)], "id string, viewer_count long")
    second = spark.createDataFrame([("b", 2), ("c", 3)], "id string, viewer_count long")
    replace_table(first, name, location_root=f"{scratch}/tables")
    got = replace_table(second, name, location_root=f"{scratch}/tables")
    assert sorted(r.id for r in got.collect()) == ["b", "c"]
    changed = spark.createDataFrame([("d", "x")], "id string, title string")
    assert replace_table(changed, name, location_root=f"{scratch}/tables").columns == ["id", "title"]


def test_clustered_layout_partitions_by_language(spark, scratch):
    rows = snapshots_frame(spark, [snapshot_row(id=str(i), language=lang, game_id=str(i % 3))
                                   for i, lang in enumerate(["en", "de", None, "en"])])
    folder = write_landing(f"{scratch}/in", stream_snapshots=rows, game_dim=games_frame(spark, [("0", "Zero")]))
    out = f"{scratch}/clustered"
    got = etl.publish_clustered_streams(spark, folder, target=out)
    assert got.count() == 4 and got.columns[0] == "snapshot_ts"
    parts = sorted(p for p in os.listdir(out) if p.startswith("language="))
    assert parts == ["language=__HIVE_DEFAULT_PARTITION__", "language=de", "language=en"]
    assert got.where(F.col("language").isNull()).count() == 1


def test_processed_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up titles covering the characters CSV handling tends to break.
    titles = ['comma, here', 'quote " inside', 'line\nbreak', '  outer spaces  ', '日本語', 'None', None, '\\ back']
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 12, 0, 0, 123456), t, ["a b", 'c"d'] if i % 2 else None, i, i % 2 == 0)
         for i, t in enumerate(titles)],
        "extracted_at timestamp, title string, tags array<string>, viewer_count long, is_mature boolean")
    path = f"{scratch}/csv"
    write_processed_csv(df, path)
    back = read_processed_csv(spark, path).select(*df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_extract_csv_missing_game_id_fails(spark):
    rows = spark.createDataFrame([("1", "x")], "id string, title string")
    from viewscope.sources.extract_csv import type_extract_rows
    with pytest.raises(ValueError, match="game_id"):
        type_extract_rows(rows)


def test_extract_csv_files_bind_by_header(spark, scratch):
    path = f"{scratch}/extract.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('title,extra,viewer_count,game_id,tags,is_mature\n')
        fh.write('"a, b",x,123.0,10.0,"[\'English\', \'FPS\']",True\n')
        fh.write('None,,,,[],\n')
    from viewscope.sources.extract_csv import read_extract_csv
    rows = read_extract_csv(spark, path).collect()
    assert rows[0].title == "a, b"
    assert (rows[0].viewer_count, rows[0].game_id, rows[0].tags, rows[0].is_mature, rows[0].extra) == \
        (123, "10", ["English", "FPS"], True, "x")
    assert (rows[1].title, rows[1].viewer_count, rows[1].game_id, rows[1].tags, rows[1].is_mature) == \
        ("None", None, None, [], None)


def test_replace_table_over_jdbc(spark, scratch, sf_small):
    # An embedded in-memory database seen only by this process.
    url = "jdbc:derby:memory:viewscope_replace;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    first = etl.replace_streams_table(spark, sf_small, name="STREAMS_A", url=url, properties=props)
    expected = etl.replace_streams_table(spark, sf_small, name="streams_catalog_check")
    assert normalized_rows(first) == normalized_rows(expected)
    again = etl.replace_streams_table(spark, sf_small, name="STREAMS_A", url=url, properties=props)
    assert again.count() == expected.count()


def normalized_rows(df):
    from tests.compare import normalized
    return normalized(df.collect())


def test_sql_over_the_stored_table(spark, sf_small):
    got = etl.query_streams_sql(spark, sf_small, "SELECT language, count(*) AS n FROM streams GROUP BY language")
    direct = spark.read.parquet(f"{sf_small}/stream_snapshots.parquet").groupBy("language").count()
    assert sorted((r.language or "", r.n) for r in got.collect()) == \
        sorted((r.language or "", r["count"]) for r in direct.collect())


def test_games_csv_missing_file_or_key_gives_empty_dimension(spark, scratch):
    from viewscope.sources.extract_csv import read_games_csv
    assert read_games_csv(spark, f"{scratch}/absent.csv").count() == 0
    path = f"{scratch}/nokey.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name\nAlpha\n")
    assert read_games_csv(spark, path).count() == 0
    good = f"{scratch}/games.csv"
    with open(good, "w", encoding="utf-8") as fh:
        fh.write("id,name\n10.0,Alpha\n")
    assert [tuple(r) for r in read_games_csv(spark, good).collect()] == [("10.0", "Alpha", None)]


def test_raw_csv_round_trip(spark, scratch, sf_small):
    from viewscope.sources.extract_csv import read_extract_csv, read_games_csv, write_raw_csv
    raw = etl.land_raw_extract(spark, sf_small, target=f"{scratch}/landed")
    games = spark.read.parquet(f"{scratch}/landed/raw_games")
    write_raw_csv(raw, games, f"{scratch}/csv")
    back = read_extract_csv(spark, f"{scratch}/csv/streams").select(*raw.columns)
    typed = raw.select(*[F.col(c).cast("string").alias(c) if c in ("snapshot_ts",) else F.col(c) for c in raw.columns])
    assert back.count() == raw.count()
    assert sorted(r.tags or [] for r in back.collect()) == sorted(r.tags or [] for r in typed.collect())
    assert read_games_csv(spark, f"{scratch}/csv/games").count() == games.count()


def test_replace_table_ignores_a_temporary_view_of_the_same_name(spark, scratch):
    name = "streams_view_clash"
    replace_table(spark.createDataFrame([("a", 1)], "id string, viewer_count long"), name,
                  location_root=f"{scratch}/tables")
    spark.createDataFrame([("x",)], "other string").createOrReplaceTempView(name)
    try:
        got = replace_table(spark.createDataFrame([("b", 2)], "id string, viewer_count long"), name,
                            location_root=f"{scratch}/tables")
        assert [r.id for r in got.collect()] == ["b"]
        assert spark.table(name).columns == ["other"]
    finally:
        spark.catalog.dropTempView(name)


def test_a_blank_language_stays_blank(spark, scratch):
    from viewscope.sources.tables import read_clustered, write_clustered

    rows = spark.createDataFrame([("", 1), (None, 2), ("en", 3)], "language string, n int")
    write_clustered(rows, f"{scratch}/out", cluster_cols=["n"])
    assert sorted((r.n, r.language) for r in read_clustered(spark, f"{scratch}/out", rows.schema).collect()) == [
        (1, ""), (2, None), (3, "en")]


def test_sql_and_no_rewrite_over_a_published_table(spark, sf_mid, scratch):
    from viewscope.plans import etl

    rows = etl.snapshot_etl(spark, sf_mid, target=f"{scratch}/streams")
    counted = etl.query_streams_sql(spark, f"{scratch}/nowhere", "SELECT count(*) AS n FROM streams", f"{scratch}/streams")
    assert counted.first().n == rows.count() > 0
