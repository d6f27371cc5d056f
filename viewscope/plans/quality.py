"""Data quality: a one-pass audit of the landing and a quarantine of rows that break rules."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.plans.common import catalog_names, dimension_names
from viewscope.session import new_run_dir
from viewscope.sources import landing
from viewscope.sources.tables import overwrite_parquet

log = logging.getLogger(__name__)

LATE_AFTER_SECONDS = 3600


def fingerprint_columns(rows: DataFrame) -> list:
    """A 128-bit fingerprint per row: two independent 64-bit hashes of every column.

    Counting distinct fingerprints instead of distinct rows shuffles 16
    bytes per row rather than the row.  Spark's hashes skip nulls, so a
    null mask and JSON for arrays go into the hash to keep rows such as
    (null, 'a') and ('a', null) apart.  Two different rows share a
    fingerprint with probability about n**2 / 2**129.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in rows.columns])
    values = [F.to_json(F.col(c)) if dtype.startswith(("array", "struct", "map")) else F.col(c)
              for c, dtype in rows.dtypes]
    return [F.xxhash64(mask, *values).alias("_h1"), F.xxhash64(F.lit("second"), mask, *values).alias("_h2")]


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts per check over the broadcast landing, with the total.

    One scan and one aggregation: the row checks are conditional counts,
    and repeated rows (rows minus distinct rows) come from a distinct
    count of row fingerprints in the same aggregate.
    """
    rows = landing.stream_snapshots(spark, data_dir)
    fingerprinted = rows.select("*", *fingerprint_columns(rows))
    known = (dimension_names(spark, data_dir).select("game_id")
             .unionByName(catalog_names(spark, data_dir).select("game_id")).distinct()
             .withColumn("_known", F.lit(True)))
    keyed = fingerprinted.withColumn("_key", vf.normalize_key("game_id")) \
                         .join(known.withColumnRenamed("game_id", "_key"), "_key", "left")
    lateness = F.unix_micros("landed_at") - F.unix_micros("snapshot_ts")
    checks = {
        "missing_game_id": F.coalesce(F.col("game_id") == "", F.col("game_id").isNull()),
        "bad_started_at": vf.parse_utc("started_at").isNull(),
        "missing_viewer_count": F.col("viewer_count").isNull(),
        "negative_viewer_count": F.coalesce(F.col("viewer_count") < 0, F.lit(False)),
        "missing_game_name": F.coalesce(F.col("game_name") == "", F.lit(True)),
        "unmatched_game_id": F.col("_key").isNotNull() & F.col("_known").isNull(),
        "late_row": F.coalesce(lateness > LATE_AFTER_SECONDS * 1_000_000, F.lit(False)),
        "missing_language": F.col("language").isNull(),
    }
    one = keyed.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(cond).alias(name) for name, cond in checks.items()],
                    F.count_distinct("_h1", "_h2").alias("_distinct"))
    one = one.withColumn("repeated_row", F.col("total_rows") - F.col("_distinct"))
    names = list(checks) + ["repeated_row"]
    entries = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failing_rows"),
                                 F.col("total_rows").alias("total_rows")) for n in names])
    return one.select(F.inline(entries))


RULES = ["missing_id", "bad_started_at", "missing_viewer_count", "negative_viewer_count", "missing_game_id"]


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the validation rules a row breaks, in rule order."""
    tests = {
        "missing_id": F.coalesce(F.col("id") == "", F.lit(True)),
        "bad_started_at": vf.parse_utc("started_at").isNull(),
        "missing_viewer_count": F.col("viewer_count").isNull(),
        "negative_viewer_count": F.coalesce(F.col("viewer_count") < 0, F.lit(False)),
        "missing_game_id": F.coalesce(F.regexp_replace("game_id", r"\.0$", "") == "", F.lit(True)),
    }
    marks = F.array(*[F.when(tests[r], F.lit(r)) for r in RULES])
    return rows.withColumn("reasons", F.filter(marks, lambda x: x.isNotNull()))


def spark_count(obs: Observation, path: str, rows: DataFrame) -> int:
    """Rows observed while writing ``path``, else the written table's count."""
    try:
        value = obs.get.get("n")
    except (Py4JJavaError, PySparkException):
        value = None
    return int(value) if value is not None else rows.sparkSession.read.parquet(path).count()


def split_rows(rows: DataFrame, target: str) -> dict[str, int]:
    """Write clean rows unchanged and quarantined rows with reasons to two tables."""
    checked = with_reasons(rows)
    clean_obs, bad_obs = Observation("clean"), Observation("quarantined")
    clean = checked.where(F.size("reasons") == 0).drop("reasons").observe(clean_obs, F.count(F.lit(1)).alias("n"))
    bad = checked.where(F.size("reasons") > 0).observe(bad_obs, F.count(F.lit(1)).alias("n"))
    overwrite_parquet(clean, f"{target}/clean")
    overwrite_parquet(bad, f"{target}/quarantine")
    counts = {"clean": spark_count(clean_obs, f"{target}/clean", rows),
              "quarantined": spark_count(bad_obs, f"{target}/quarantine", rows)}
    log.info("quarantine split: %s", counts)
    return counts


def quarantine_bad_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split the landing into clean and quarantined rows; return the quarantine."""
    target = target or new_run_dir(spark, "validated")
    split_rows(landing.stream_snapshots(spark, data_dir), target)
    return spark.read.parquet(f"{target}/quarantine").select("id", "snapshot_ts", "landed_at", "reasons")
