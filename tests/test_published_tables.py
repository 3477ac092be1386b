"""Tables published by the nightly job answer queries with the same rows as the sources."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from rentwise.sources import clustered


@pytest.fixture(scope="module")
def data(sf_small):
    """A copy of the smallest sample, for which nothing has been published yet."""
    folder = tempfile.mkdtemp(prefix="rentwise-published-", dir="/tmp")
    for table in ("rent_roll", "competition"):
        shutil.copyfile(f"{sf_small}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_skips_row_groups(spark, monkeypatch):
    monkeypatch.setattr(clustered, "ROW_GROUP_BYTES", 1 << 16)
    table = tempfile.mkdtemp(prefix="rentwise-lookup-", dir="/tmp")
    units = spark.range(400_000).select(F.lit("One large property").alias("property"), F.col("id").cast("string").alias("unit_id"),
                                        F.rand(1).alias("rent"))
    clustered.publish_clustered(units, table, ["property", "unit_id"], "test", bloom=["unit_id"])
    found = clustered.read_made_for(spark, table, "test").filter("unit_id = '77777'")
    rows = found.collect()
    read = found._jdf.queryExecution().executedPlan()
    assert len(rows) == 1
    seen = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(read.collectLeaves()).get(0)
    assert 0 < seen.metrics().apply("numOutputRows").value() < 100_000
