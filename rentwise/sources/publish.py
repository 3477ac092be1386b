"""Atomic publishing of tables as immutable versions plus a commit log.

A table lives in a folder with two parts:

* ``data/<version>/``    one complete parquet dataset per published version;
* ``_commits/<version>/`` a one-row JSON record naming that version's data folder.

A writer first writes the data folder (Spark's output committer only exposes it, with
``_SUCCESS``, once every task has finished), then writes the commit record. Readers take
the highest committed record. A run that fails or stops before its commit leaves the
previous version current, a partly written data folder is never named by a commit, and
two writers cannot commit the same version (the record is written with ``errorifexists``).
Every step is a plain Spark write, so it works on any file system Spark writes to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def _hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All commit records of a table (empty when nothing was ever committed)."""
    pattern = f"{table_dir}/_commits/*"
    if not _hadoop_path_exists(spark, f"{table_dir}/_commits"):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).json(pattern)


def current_commit(spark: SparkSession, table_dir: str) -> dict | None:
    """The latest commit record as a dict, or None. Reads one tiny JSON file per version."""
    latest = committed_versions(spark, table_dir).orderBy(F.col("version").desc()).limit(1)
    rows = latest.collect()
    return rows[0].asDict() if rows else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    commit = current_commit(spark, table_dir)
    if commit is None:
        return None
    return spark.read.parquet(commit["data_path"])


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """One committed version; older versions stay readable after newer ones are published."""
    rows = committed_versions(spark, table_dir).filter(F.col("version") == version).collect()
    if not rows:
        raise LookupError(f"{table_dir} has no committed version {version}")
    return spark.read.parquet(rows[0]["data_path"])


def data_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/data/v{version:012d}"


def commit(spark: SparkSession, table_dir: str, version: int, path: str, note: str = "") -> None:
    record = spark.createDataFrame(
        [(version, path, datetime.now(timezone.utc).isoformat(), note)], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{table_dir}/_commits/v{version:012d}")


def next_version(spark: SparkSession, table_dir: str) -> int:
    current = current_commit(spark, table_dir)
    return 1 if current is None else int(current["version"]) + 1


def publish(df: DataFrame, table_dir: str, note: str = "", version: int | None = None,
            partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> int:
    """Write ``df`` as a new version of the table and make it current; return the version.

    ``version`` defaults to one past the current version. Writing an uncommitted version
    again replaces its partial data; a committed version is never rewritten.
    """
    spark = df.sparkSession
    if version is None:
        version = next_version(spark, table_dir)
    path = data_path(table_dir, version)
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, table_dir, version, path, note)
    return version
