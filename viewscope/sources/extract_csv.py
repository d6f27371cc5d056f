"""The extract CSV: typing its text fields, and a lossless processed CSV.

Extract files have a header and a varying set of columns, so they are
read with every field as text and bound by header name; types are then
given by column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.broadcasts import strip_float_suffix
from viewscope.schema import EXTRACT_CSV_COLUMNS, PROCESSED_TYPES

# Options that keep awkward text intact: RFC 4180 quoting, quoted line
# breaks, outer spaces kept, UTF-8, UTC timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def type_extract_rows(df: DataFrame) -> DataFrame:
    """Text extract rows to typed raw columns, bound by name.

    Only '' becomes null ('None', 'NA', 'null' and outer spaces stay
    text).  viewer_count takes whole-number text ('42' or '42.0'),
    is_mature 'True'/'False' in any case, tags a Python list literal;
    game_id loses a float-style '.0'.  Extra columns pass through.
    """
    if "game_id" not in df.columns:
        raise ValueError("extract rows have no 'game_id' column")
    typed = {
        "game_id": strip_float_suffix("game_id"),
        "viewer_count": vf.whole_number("viewer_count"),
        "tags": vf.python_list("tags"),
        "is_mature": vf.bool_text("is_mature"),
    }
    out = []
    for c in df.columns:
        if c in typed:
            out.append(typed[c].alias(c))
        elif c == "extracted_at":
            out.append(F.col(c).cast("timestamp").alias(c))
        elif dict(df.dtypes)[c] == "string":
            out.append(vf.blank_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    ordered = [c for c in EXTRACT_CSV_COLUMNS if c in df.columns] + \
              [c for c in df.columns if c not in EXTRACT_CSV_COLUMNS]
    return df.select(*out).select(*ordered)


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read extract CSV files by header name with every field as text, then type them."""
    text = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return type_extract_rows(text)


def write_processed_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV files with a header.

    Timestamps are ISO 8601 text in UTC with microseconds and tags a JSON
    array, so :func:`read_processed_csv` gives the same rows back.
    """
    out = [F.to_json(c).alias(c) if c == "tags" else F.col(c) for c in df.columns]
    df.select(*out).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed CSV by header name and cast each column by name."""
    text = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    cols = []
    for c in text.columns:
        kind = PROCESSED_TYPES.get(c)
        if c == "tags":
            cols.append(F.from_json(c, "array<string>").alias(c))
        elif kind is None or kind.simpleString() == "string":
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).try_cast(kind).alias(c))
    return text.select(*cols)


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a games CSV (``id``, ``name``, ``box_art_url``) by header, all text.

    A missing file, or one without an ``id`` column, gives an empty
    dimension rather than an error.
    """
    from pyspark.errors import AnalysisException

    from viewscope.schema import GAMES

    try:
        text = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], GAMES)
    if "id" not in text.columns:
        return spark.createDataFrame([], GAMES)
    cols = [F.col(c).alias(c) if c in text.columns else F.lit(None).cast("string").alias(c)
            for c in ("id", "name", "box_art_url")]
    return text.select(*cols)


def write_raw_csv(streams: DataFrame, games: DataFrame, path: str) -> None:
    """Overwrite the raw extract as two UTF-8 CSV tables with headers.

    ``<path>/streams`` holds the broadcast rows (tags as a JSON array,
    which :func:`read_extract_csv` reads back as a list literal) and
    ``<path>/games`` the games they need.
    """
    write_processed_csv(streams, f"{path.rstrip('/')}/streams")
    games.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path.rstrip('/')}/games")
