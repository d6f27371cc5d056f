"""Column lists and types of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one broadcast as the streams endpoint returns it.
RAW_STREAM_FIELDS = [
    "id", "user_id", "user_login", "user_name", "game_id", "game_name", "type", "title",
    "viewer_count", "language", "started_at", "tags", "is_mature",
]

# Processed broadcast columns, in output order.  broadcaster_language is
# kept when the input has it.
PROCESSED_COLUMNS = [
    "id", "user_id", "user_login", "user_name", "game_id", "game_name", "type", "title",
    "viewer_count", "language", "broadcaster_language", "started_at", "hour_of_day",
    "weekday", "is_weekend", "tags", "is_mature",
]

# Processed columns of a snapshot built from API pages (no broadcaster_language).
SNAPSHOT_COLUMNS = [c for c in PROCESSED_COLUMNS if c != "broadcaster_language"]

PROCESSED_TYPES = {
    "snapshot_ts": T.TimestampType(),
    "extracted_at": T.TimestampType(),
    "id": T.StringType(),
    "user_id": T.StringType(),
    "user_login": T.StringType(),
    "user_name": T.StringType(),
    "game_id": T.StringType(),
    "game_name": T.StringType(),
    "type": T.StringType(),
    "title": T.StringType(),
    "viewer_count": T.LongType(),
    "language": T.StringType(),
    "broadcaster_language": T.StringType(),
    "started_at": T.TimestampType(),
    "hour_of_day": T.IntegerType(),
    "weekday": T.StringType(),
    "is_weekend": T.BooleanType(),
    "tags": T.ArrayType(T.StringType()),
    "is_mature": T.BooleanType(),
}


def struct_of(columns: list[str], types: dict[str, T.DataType] | None = None) -> T.StructType:
    """A StructType for the named columns, taking types from ``types``."""
    types = types or PROCESSED_TYPES
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


PAGE_ELEMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("viewer_count", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("is_mature", T.BooleanType()),
])

STREAM_PAGES = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("request_language", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("data", T.ArrayType(PAGE_ELEMENT)),
    T.StructField("pagination", T.StructType([T.StructField("cursor", T.StringType())])),
    T.StructField("landed_at", T.TimestampType()),
])

STREAM_SNAPSHOTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("viewer_count", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("broadcaster_language", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("is_mature", T.BooleanType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("request_language", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

GAMES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("box_art_url", T.StringType()),
])

# The extract CSV, every field text except the run time.
EXTRACT_CSV_COLUMNS = [
    "extracted_at", "id", "user_id", "user_login", "user_name", "game_id", "game_name", "type",
    "title", "viewer_count", "started_at", "language", "thumbnail_url", "tag_ids", "tags",
    "is_mature",
]
