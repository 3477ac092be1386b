"""Published tables clustered by a key: bucketed and sorted files under a commit log.

Two tables clustered by the same key join and group by it without a shuffle. Within its
bucket a table is sorted by the key, and a Parquet bloom filter per row group tells which
groups can hold a value, so looking up one key skips almost all of them.

Buckets are known to the session catalogue only. A session that hasn't written a table
registers its files again when it first reads them.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentwise.sources import publish

#: Uncompressed bytes of a row group: small enough that a lookup reads little.
ROW_GROUP_BYTES = 8 << 20


def _name(path: str) -> str:
    return f"rentwise_{hashlib.sha1(path.encode()).hexdigest()[:20]}"


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_version(df: DataFrame, table_dir: str, keys: list[str], version: int, sort: list[str] | None = None,
                  bloom: list[str] | None = None, placed: bool = False) -> dict:
    """Write ``df`` to a new folder of the table and return what ``commit`` needs; nothing is current yet.

    ``placed`` rows already lie in ``bucket_count`` partitions by the keys and aren't moved again.
    """
    buckets = bucket_count(df.sparkSession)
    path = f"{publish.data_path(table_dir, version)}-{uuid.uuid4().hex[:8]}"
    writer = (
        (df if placed else df.repartition(buckets, *keys)).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys, *(sort or []))
        .option("path", path).option("parquet.block.size", ROW_GROUP_BYTES)
    )
    for column in bloom or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.saveAsTable(_name(path))
    return {"path": path, "keys": keys, "buckets": buckets}


def commit(spark: SparkSession, table_dir: str, version: int, layout: dict, made_for: str) -> None:
    """Make a written version current. ``made_for`` names the sources and settings it was made for."""
    publish.commit(spark, table_dir, version, layout["path"], json.dumps(layout | {"made_for": made_for}))


def publish_clustered(df: DataFrame, table_dir: str, keys: list[str], made_for: str, **layout) -> None:
    version = publish.next_version(df.sparkSession, table_dir)
    commit(df.sparkSession, table_dir, version, write_version(df, table_dir, keys, version, **layout), made_for)


def read_layout(spark: SparkSession, layout: dict) -> DataFrame:
    """The files of one version as a bucketed table."""
    name, keys = _name(layout["path"]), ", ".join(f"`{k}`" for k in layout["keys"])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(layout["path"]).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                  f"INTO {layout['buckets']} BUCKETS LOCATION '{layout['path']}'")
    return spark.table(name)


def read_made_for(spark: SparkSession, table_dir: str, made_for: str) -> DataFrame | None:
    """The current version, if it was made for exactly these sources and settings."""
    current = publish.current_commit(spark, table_dir)
    if current is None or not current["note"].startswith("{"):
        return None
    layout = json.loads(current["note"])
    if layout["made_for"] != made_for:
        return None
    return read_layout(spark, layout) if layout.get("keys") else spark.read.parquet(layout["path"])
