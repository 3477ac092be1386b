"""Jobs: positions, streams against their batch forms, nightly publishing and batch pricing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from rentwise.operators.comparables import MART_COLUMNS
from rentwise.plans import portfolio
from rentwise.sources import publish, tables
from tests.conftest import rows_equal, spark_rows


def test_vacant_units_limit_is_prefix(spark, sf_small):
    full = portfolio.vacant_units(spark, sf_small).filter(F.col("position") <= 100)
    head = portfolio.vacant_units(spark, sf_small, limit=100)
    rows_equal(spark_rows(full), spark_rows(head))


@pytest.fixture
def many_files(spark, sf_small, tmp_path):
    """The sources as tables of several files, the last file of the streamed ones held back."""
    later = {}
    for table in ("rent_roll", "competition", "pricing_requests"):
        parts = spark.read.parquet(f"{sf_small}/{table}.parquet").randomSplit([0.35, 0.35, 0.3], 7)
        path = f"{tmp_path}/{table}.parquet"
        if table == "rent_roll":
            parts[2].coalesce(1).write.mode("append").parquet(path)
        else:
            later[path] = parts[2]
        for part in parts[:2]:
            part.coalesce(1).write.mode("append").parquet(path)

    def deliver():
        for path, part in later.items():
            part.coalesce(1).write.mode("append").parquet(path)

    return str(tmp_path), deliver
