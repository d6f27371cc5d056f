"""Writing tables and publishing them so readers never see a half-written one.

A published table lives in a folder with one sub-folder per version and
a ``_commits`` log.  A version is written whole first; only then is a
one-row commit record appended, naming the version.  Readers follow the
newest record, so an interrupted or failed write is never visible, and a
rerun just adds another complete version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

COMMIT_SCHEMA = T.StructType([
    T.StructField("version_path", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def by_partition_ranges(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Arrange rows so that a partitioned write makes few files.

    Rows are range-partitioned on the partition columns, then on a hash
    of the whole row: each task holds a contiguous run of partition
    values (so files grow with tasks plus partitions, not their product),
    and a partition value holding many rows is still split over several
    tasks.  The hash is deterministic, so a retried task gets the same rows.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_cols], F.xxhash64(*df.columns))


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace whatever is at ``path`` with ``df`` as Parquet."""
    if partition_by:
        by_partition_ranges(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, target: str, label: str = "v") -> str:
    """Write ``df`` whole into a new version folder of ``target``; return its path."""
    path = f"{target.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit_version(spark: SparkSession, target: str, version_path: str,
                   snapshot_ts: dt.datetime | None = None, row_count: int | None = None) -> None:
    """Append the commit record that makes ``version_path`` the published version."""
    record = spark.createDataFrame(
        [(version_path, snapshot_ts, row_count, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{COMMITS}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def latest_commit(spark: SparkSession, target: str):
    """The newest commit record of a published table, or None."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMITS}")
        rows = log.orderBy(F.desc("committed_at")).limit(1).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return rows[0] if rows else None


def read_published(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The published version of a table, or None when nothing is published."""
    commit = latest_commit(spark, target)
    if commit is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(commit["version_path"])


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """A stored table: the folder of a published one, a folder of Parquet files or a catalog name."""
    if "/" not in table:
        return spark.table(table)
    published = read_published(spark, table)
    return published if published is not None else spark.read.parquet(table)


def publish(spark: SparkSession, df: DataFrame, target: str,
            snapshot_ts: dt.datetime | None = None) -> str:
    """Write a new version and switch readers to it once it is whole."""
    path = write_version(df, target)
    count = spark.read.parquet(path).count()
    commit_version(spark, target, path, snapshot_ts, count)
    return path


def replace_table(df: DataFrame, name: str = "streams", url: str | None = None,
                  properties: dict[str, str] | None = None, location_root: str | None = None) -> DataFrame:
    """Drop and recreate a table with ``df``'s rows; return the table as read back.

    With a database ``url`` the rows go through JDBC, replacing the table;
    array and struct columns travel as JSON text and are parsed back.
    Otherwise the table is a catalog table in the current database (a
    temporary view of the same name is left alone): the rows are first
    written whole to a fresh folder, and only then does the catalog entry
    switch to it, so readers see the old rows or the new ones, never a mix.
    """
    spark = df.sparkSession
    if url:
        props = dict(properties or {})
        nested = [f for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
        flat = df.select(*[F.to_json(c).alias(c) if any(f.name == c for f in nested) else F.col(c)
                           for c in df.columns])
        flat.write.mode("overwrite").jdbc(url, name, properties=props)
        back = spark.read.jdbc(url, name, properties=props)
        renamed = {c.upper(): c for c in df.columns}
        back = back.select(*[F.col(c).alias(renamed.get(c.upper(), c)) for c in back.columns])
        return back.select(*[F.from_json(f.name, f.dataType).alias(f.name) if f in nested
                             else F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    if location_root is None:
        from viewscope.session import work_root
        location_root = f"{work_root(spark)}/tables"
    path = write_version(df, f"{location_root.rstrip('/')}/{name}")
    database = spark.catalog.currentDatabase()
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        current = spark.table(qualified).schema
        if current == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(qualified)
            return spark.table(qualified)
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return spark.table(qualified)


def write_clustered(df: DataFrame, path: str, partition_col: str = "language",
                    cluster_cols: list[str] | None = None) -> None:
    """Lay a table out for lookups: one folder per ``partition_col`` value,
    rows sorted within files by ``cluster_cols``.

    Range partitioning on the partition column and the cluster columns
    keeps each file to a narrow range of keys, and spreads a hot language
    or game over many tasks instead of one.  A folder name can't tell '' from
    null, so the files say which rows had ''; see :func:`read_clustered`.
    """
    cluster_cols = cluster_cols or ["game_id", "hour_of_day", "started_at"]
    laid_out = (df.repartitionByRange(partition_col, *cluster_cols)
                  .sortWithinPartitions(partition_col, *cluster_cols))
    blank = F.coalesce(F.col(partition_col) == "", F.lit(False))
    (laid_out.withColumn(f"{partition_col}_is_blank", blank)
             .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def read_clustered(spark: SparkSession, path: str, schema: T.StructType, partition_col: str = "language") -> DataFrame:
    """The rows that :func:`write_clustered` wrote, with the columns of ``schema``."""
    blank = f"{partition_col}_is_blank"
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(blank, T.BooleanType())])).parquet(path)
    return stored.withColumn(partition_col, F.when(F.col(blank), F.lit("")).otherwise(F.col(partition_col))).select(*schema.names)
