"""Shared pieces: the word rule, stable intermediate tables and distributed running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.sources.shared import shared_folder, stored

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text``: its runs without white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet table in the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows of ids and numbers up to which one side of a join is sent to every task.
SMALL_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, computed once, for the smaller side of a join: sent to all tasks only if it is small."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


#: Column with the key of a row, which tells even equal rows and those without an id apart. The name is reserved.
ROW_KEY = "_pipeline_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW_KEY`` per row, unless they have one.

    The table is written with its keys, as they would change if they were worked out again.
    """
    return docs if ROW_KEY in docs.columns else written(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` with all columns, less the rows whose ``ROW_KEY`` is in the one column of ``keys``."""
    gone = small_side(keys.toDF("gone").distinct())
    return docs.join(gone, docs[ROW_KEY] == gone["gone"], "left_anti")


def with_running_total(df: DataFrame, groups: list[str], order: list[str], value: str,
                       name: str, cells: int = 1024) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows before each one in its group.

    ``order`` starts with a 64-bit hash column. Its upper bits cut every group into
    ``cells`` ranges: one small table holds the totals of all earlier ranges, and a window
    only ever sorts the rows of one range, so a group of any size is spread over many tasks.
    Rows equal in all ``order`` columns are interchangeable.
    """
    cell, total, before = "_rt_cell", "_rt_total", "_rt_before"
    keys = [*groups, cell]
    ranged = df.withColumn(cell, F.shiftright(F.col(order[0]), 65 - cells.bit_length()))
    totals = ranged.groupBy(*keys).agg(F.sum(value).alias(total))
    earlier = Window.partitionBy(*groups).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(k).alias(f"_rt_{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(before),
    )
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_rt_{i}"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(totals, same)
        .withColumn(name, F.col(before) + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop(cell, before, *[f"_rt_{i}" for i in range(len(keys))])
    )
