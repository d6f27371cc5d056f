"""Small landing tables built by tests, written where the jobs read them."""

from __future__ import annotations

import datetime as dt
import os

from viewscope import schema as s

UTC = dt.timezone.utc

SNAPSHOT_DEFAULTS = {
    "id": "1", "user_id": "u1", "user_login": "u1", "user_name": "U1", "game_id": "10", "game_name": "Alpha",
    "type": "live", "title": "a title", "viewer_count": 100, "language": "en", "broadcaster_language": "en",
    "started_at": "2024-03-01T10:00:00Z", "tags": ["English"], "is_mature": False,
    "snapshot_ts": dt.datetime(2024, 3, 1, 12, 0), "request_language": None,
    "landed_at": dt.datetime(2024, 3, 1, 12, 1),
}


def snapshot_row(**fields) -> dict:
    row = dict(SNAPSHOT_DEFAULTS)
    row.update(fields)
    return row


def snapshots_frame(spark, rows: list[dict]):
    names = [f.name for f in s.STREAM_SNAPSHOTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], s.STREAM_SNAPSHOTS)


def games_frame(spark, rows: list[tuple]):
    padded = [tuple(list(r) + [None] * (3 - len(r))) for r in rows]
    return spark.createDataFrame(padded, s.GAMES)


def element(id_, **fields) -> dict:
    row = {f.name: None for f in s.PAGE_ELEMENT.fields}
    row.update({"id": id_, "user_id": "u" + id_, "user_login": "u" + id_, "user_name": "U" + id_,
                "game_id": "10", "game_name": "Alpha", "type": "live", "title": "t", "viewer_count": 10,
                "language": "en", "started_at": "2024-03-01T10:00:00Z", "tags": [], "is_mature": False})
    row.update(fields)
    return row


def page(snapshot_ts, language, page_no, elements, cursor="next"):
    data = None if elements is None else [tuple(e[f.name] for f in s.PAGE_ELEMENT.fields) for e in elements]
    pagination = None if cursor is False else (cursor,)
    return (snapshot_ts, language, page_no, data, pagination, snapshot_ts + dt.timedelta(seconds=5))


def pages_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, s.STREAM_PAGES)


def write_landing(folder: str, **tables) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` tables; return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
