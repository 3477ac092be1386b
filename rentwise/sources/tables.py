"""Readers for the raw sources.

A data folder holds one parquet table per source (``rent_roll.parquet``,
``competition.parquet``, ``pricing_requests.parquet``). Readers check the stored schema
(a footer read, no data scan), then project the declared columns with casts, so that
every later job sees the declared types whatever integer or text width was stored.
Column names match ignoring case, as in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.sources import schemas


class SourceSchemaError(ValueError):
    """A raw source lacks a required column or stores it under a refused type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def type_name(data_type: T.DataType) -> str:
    return data_type.simpleString().lower()


def check_columns(table: str, stored: T.StructType) -> list[dict]:
    """One record per required column: presence, stored type and whether it is accepted."""
    by_lower = {f.name.lower(): f for f in stored.fields}
    rows = []
    for name, accepted in schemas.REQUIRED[table]:
        field = by_lower.get(name.lower())
        found = type_name(field.dataType) if field is not None else None
        rows.append(
            {
                "table_name": table,
                "column_name": name,
                "present": field is not None,
                "found_type": found,
                "type_ok": field is not None and found in accepted,
            }
        )
    return rows


def _cast(column: F.Column, stored: T.DataType, declared: T.DataType) -> F.Column:
    if stored == declared:
        return column
    if isinstance(stored, T.StringType) and not isinstance(declared, T.StringType):
        return column.try_cast(declared)
    return column.cast(declared)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``; refuse a missing or mistyped column."""
    problems = [r for r in check_columns(table, df.schema) if not r["type_ok"]]
    if problems:
        detail = ", ".join(
            f"{r['column_name']} ({r['found_type'] or 'missing'})" for r in problems
        )
        raise SourceSchemaError(f"{table}: unusable required columns: {detail}")
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    optional = {name for name, _ in schemas.OPTIONAL.get(table, [])}
    columns = []
    for field in schemas.DECLARED[table].fields:
        stored = by_lower.get(field.name.lower())
        if stored is None:
            if field.name not in optional:
                raise SourceSchemaError(f"{table}: missing column {field.name}")
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        columns.append(
            _cast(F.col(f"`{stored.name}`"), stored.dataType, field.dataType).alias(field.name)
        )
    return df.select(*columns)


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


def read_rent_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "rent_roll")


def read_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "competition")


def read_pricing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "pricing_requests")


def source_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A text that changes whenever a file of these sources is added, replaced or removed.

    Only the file listing is read, never the content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, name) for name in names])
    count, total = files.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}-{total}"
