"""The prefix trie of all conversations, built in sorted shards around a splitter skeleton.

A conversation is a path of turn digests, and paths in sorted order are a walk through the
trie. Splitter paths cut that order into shards of about equal size. Only a node that is a
prefix of a splitter can have members in two shards: these few nodes are the skeleton, which
every task gets. A task walks through its shard once and finishes all other nodes; of the
skeleton nodes it knows a part, and the parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored

#: Distinct paths that a shard should hold, and paths sampled for each splitter.
SHARD_PATHS = 200_000
SAMPLE_PER_SHARD = 32
#: Turns of a splitter at most. It bounds the skeleton to this many nodes a shard; paths that
#: share more turns than that stay in one shard, where they are walked through like all others.
SPLITTER_TURNS = 64
#: Bytes of a turn's digest in a path.
STEP = 16
_ENDS_RANGE_BITS = 10

_NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string")
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct path with the ids that end there, in strings of ascending ranges of ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    steps = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("step"),
                 F.char_length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        steps = steps.unionByName(conversations.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.step", "")).alias("path"), F.col("turns.chars").alias("chars"))
    return paths.groupBy("path", F.shiftright("conv_id", _ENDS_RANGE_BITS).alias("range")).agg(
        F.any_value("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // STEP
    low, high = 0, n // STEP  # the first `low` turns are equal, the first `high` aren't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle)
    return low


def choose_splitters(sample: list[bytes], n_shards: int) -> list[bytes]:
    """Sorted splitters that cut ``sample`` evenly, each as short as tells its neighbours apart."""
    paths = sorted(set(sample))
    cuts = sorted({i * len(paths) // n_shards for i in range(1, n_shards)} - {0})
    return sorted({paths[i][:STEP * (_shared_turns(paths[i - 1], paths[i]) + 1)] for i in cuts})


class _Node:
    """An open node of the walk: what its members so far add up to."""

    __slots__ = ("key", "chars", "n", "first", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes | None, chars: int):
        self.key, self.chars = key, chars  # only skeleton nodes have a key
        self.n = self.children = self.leaves = self.saved = 0
        self.first = self.ends = None
        self.waiting: list[tuple] = []

    def add(self, n: int, first: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(self.first, first)

    def digest(self) -> str | None:
        return self.ends.hexdigest() if self.ends else None


def _close(stack: list[_Node]) -> Iterator[tuple]:
    """Take the last node off the walk; yields the rows that are complete with it."""
    node, depth = stack.pop(), len(stack) - 1
    parent = stack[-1] if stack else None
    if parent:
        parent.add(node.n, node.first)
    yield from ((*row[:4], node.first, *row[5:]) for row in node.waiting)
    if node.key is not None:
        yield (node.key, node.key[:-STEP] if parent else None, node.first, depth + 1, None, node.n,
               node.children, node.leaves, node.saved, node.chars, node.digest())
        return
    leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.chars
    parent.children += 1
    parent.leaves += leaves
    parent.saved += saved
    row = (None, parent.key, node.first, depth + 1, None, node.n, node.children, leaves, saved, None,
           node.digest() or _NO_ENDS)
    if parent.key is None:
        parent.waiting.append(row)  # the parent's smallest member may still come
    else:
        yield row


def walk(rows: Iterator[tuple], skeleton: set[bytes]) -> Iterator[tuple]:
    """Nodes of one sorted shard of (path, chars, n, first, ids) rows; of skeleton nodes the shard's part."""
    stack, last = [_Node(b"", 0)], b""
    for path, chars, n, first, ids in rows:
        common = _shared_turns(last, path)
        while len(stack) > common + 1:
            yield from _close(stack)
        for depth in range(common, len(path) // STEP):
            inside = stack[-1].key is not None and path[:STEP * (depth + 1)] in skeleton
            stack.append(_Node(path[:STEP * (depth + 1)] if inside else None, chars[depth]))
        top = stack[-1]
        top.add(n, first)
        if top.ends:
            top.ends.update(b",")
        else:
            top.ends = hashlib.sha256()
        top.ends.update(ids.encode())
        last = path
    while stack:
        yield from _close(stack)


def _rows(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part in parts:
        yield from zip(*(part[c].to_pylist() for c in ("path", "chars", "n", "first", "ids")))


def _batches(nodes: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _NODES.split(", ")]
    types = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in _NODES.split(", ")]
    block: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)

    for node in nodes:
        block.append(node)
        if len(block) == size:
            yield packed()
            block = []
    if block:
        yield packed()


def _combined(parts: DataFrame) -> DataFrame:
    """The skeleton nodes of all shards, with the totals of their subtrees."""
    nodes = stored(parts.filter("key IS NOT NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("chars").alias("chars"), F.coalesce(F.max("ends_sha256"), F.lit(_NO_ENDS)).alias("ends_sha256")))
    below = nodes.groupBy(F.col("parent_key").alias("b_key")).agg(F.count("*").alias("below"))
    nodes = nodes.join(below, F.col("key") == F.col("b_key"), "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
    own_leaves = F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)
    above = F.transform(F.sequence(F.lit(0), F.col("depth").cast("int")), lambda d: F.substring("key", F.lit(1), d * STEP))
    totals = nodes.select(
        F.explode(above).alias("t_key"), own_leaves.alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    ).groupBy("t_key").agg(F.sum("leaves").alias("t_leaves"), F.sum("saved").alias("t_saved"))
    return nodes.join(totals, F.col("key") == F.col("t_key")).select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "n_children", F.col("t_leaves").alias("n_leaves"),
        F.col("t_saved").alias("saved_tokens"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for the first ``depth`` turns of its members; the root (depth 0) has all
    conversations. Returned are ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (code points that storing each turn of the subtree once would save) and
    ``ends_sha256`` (digest of the ids that end at the node, ascending, joined by commas).

    Turns are ordered by ``turn``, nulls first, and equal ones in a fixed order; a repeated row
    is a turn of its own. Null roles and texts count as empty. Rows without a conv_id are left
    out. ``conversations`` may name further ids, which then count even without turns. Without
    any conversation there are no nodes. A conversation's digests must fit into a task's memory,
    about 40 bytes a turn; its texts need not.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations))
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // SHARD_PATHS))
    sample = paths.orderBy(F.xxhash64("path", "range")).limit(n_shards * SAMPLE_PER_SHARD).select(
        F.substring("path", 1, STEP * SPLITTER_TURNS).alias("path"))
    splitters = choose_splitters([bytes(r.path) for r in sample.collect()], n_shards)
    skeleton = {s[:i] for s in splitters for i in range(0, len(s) + 1, STEP)} | {b""}

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            shards = [bisect_right(splitters, p) for p in part["path"].to_pylist()]
            yield part.append_column("shard", pa.array(shards, pa.int32()))

    def finish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(parts)
        for first in rows:  # a shard without rows has no nodes
            yield from _batches(walk(chain([first], rows), skeleton))

    dealt = paths.mapInArrow(deal, "path binary, range long, chars array<int>, n long, first long, ids string, shard int")
    shards = dealt.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("path", "range")
    nodes = stored(shards.mapInArrow(finish, _NODES))
    top = stored(_combined(nodes))
    # The skeleton has at most SPLITTER_TURNS + 1 nodes a shard, so every task can have it.
    parents = F.broadcast(top.select(F.col("key").alias("p_key"), F.col("conv_id").alias("p_conv")))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = nodes.filter("key IS NULL").drop("key", "chars").unionByName(top.drop("key"), allowMissingColumns=True)
    return found.join(parents, F.col("parent_key") == F.col("p_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "p_conv")).select(*names)
