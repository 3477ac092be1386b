"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns virtual nodes on it, and a row belongs
to the first node clockwise from the cell of its hash. A full shard takes no more rows:
those that overflow continue clockwise to the next shard with room. As the capacities add
up to the number of rows, every shard ends up full, so row counts differ by at most one.

Only row counts per cell reach the driver, one for thousands of rows. The walk round the
ring turns them into ranges of row numbers within each cell, which Spark joins back to the
rows; a window never holds more than the rows of one cell.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Cells of the ring, doubled until each holds about this many rows at most.
CELLS = 1 << 14
ROWS_PER_CELL = 50_000
VIRTUAL_NODES = 64


def ring_order(spark: SparkSession, n_shards: int, virtual_nodes: int = VIRTUAL_NODES,
               cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A node depends on its shard alone."""
    nodes = spark.range(n_shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), F.floor(F.col("id") / virtual_nodes), F.col("id") % virtual_nodes),
               F.lit(cells)).alias("cell"),
        F.floor(F.col("id") / virtual_nodes).alias("shard"),
    )
    return sorted((r.cell, r.shard) for r in nodes.collect())


def fill_ring(counts: dict[int, int], nodes: list[tuple[int, int]], n_shards: int) -> list[tuple]:
    """Ranges ``(cell, first, last, shard, slot)`` that give every row of every cell a shard.

    ``first`` and ``last`` number the rows within their cell from 1; ``slot`` is the place
    of the first of them in its shard. There is one range per cell, and one more each time a
    shard fills up.
    """
    total = sum(counts.values())
    taken = [0] * n_shards
    room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    places = [cell for cell, _ in nodes]
    ranges = []
    for cell in sorted(counts):
        left, done, at = counts[cell], 0, bisect_left(places, cell)
        while left:
            shard = nodes[at % len(nodes)][1]
            part = min(left, room[shard])
            if part:
                ranges.append((cell, done + 1, done + part, shard, taken[shard]))
                taken[shard] += part
                room[shard] -= part
                done += part
                left -= part
            at += 1
    return ranges


def assign_shards(docs: DataFrame, n_shards: int, key: list[Column], cells: int = CELLS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot``, its place there, from 0.

    ``key`` says what places a row on the ring and should tell rows apart; nulls are
    allowed. Rows with equal keys lie in one cell and are numbered in any order. Existing
    columns named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    n_rows = docs.count()
    while cells * ROWS_PER_CELL < n_rows:
        cells *= 2
    # The row is packed up, so that none of its columns can clash with those added here.
    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"), F.struct(*key).alias("key"),
        F.xxhash64(*key).alias("hash"), F.pmod(F.xxhash64(*key), F.lit(cells)).cast("long").alias("row_cell"))
    counts = {r["row_cell"]: r["count"] for r in placed.groupBy("row_cell").count().collect()}
    ranges = spark.createDataFrame(
        fill_ring(counts, ring_order(spark, n_shards, cells=cells), n_shards),
        "cell long, first long, last long, shard int, first_slot long",
    )
    number = F.row_number().over(Window.partitionBy("row_cell").orderBy("hash", "key"))
    # At most one range per cell and shard beyond the cells: a small part of the table.
    return (
        placed.withColumn("number", number)
        .join(F.broadcast(ranges), (F.col("row_cell") == F.col("cell")) & F.col("number").between(F.col("first"), F.col("last")))
        .select("row.*", "shard", (F.col("first_slot") + F.col("number") - F.col("first")).alias("slot"))
    )
