"""Near-duplicate documents by their sets of word shingles, found with chosen paths.

Each tree sends a document down along paths: at every node the path itself chooses one or two
places of the document's MinHash signature, and the values found there lead on. Similar sets
agree at most places, so they keep meeting, while others part after a few steps. A node of a
bearable size is compared exhaustively; a larger one branches further. Independent trees repeat
this until the target recall is reached.

Nodes are compared by signatures, with a margin that keeps every pair near the wanted similarity,
and yield at most one link per document: clusters that can only be too large. Then the full sets
of each cluster's documents are compared exactly. Clusters too large for one task are compared
in blocks; documents already joined to the largest group needn't be compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import small_side, stored, written
from rentwise.llm.components import connected_components

#: Places of a signature, and steps that a node takes before it is looked at again.
PLACES = 128
STEPS = 3
#: Chance that a node chooses a second place.
SECOND = 0.25
#: Documents that a node may hold before it branches further, and how often it may do so.
NODE_SIZE = 4000
ROUNDS = 4
#: Shingles of the sets that one task compares exactly, and documents of a larger cluster that go to all its tasks.
BLOCK_SHINGLES = 4_000_000
BRIDGES = 16
_PIECE = 4096
_ODD = np.random.default_rng(11).integers(0, 2**31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_U64 = np.uint64


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``text`` (A to Z without case)."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, dtype=_U64)
    if len(found) <= shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found))], dtype=_U64)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle_words))))
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles)), dtype=">u8")).astype(_U64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The lower halves of the MinHash values of a set, one for each place."""
    least = np.full(PLACES, 2**32 - 1, dtype=np.uint32)
    upper, lower = (hashes >> _U64(32)).astype(np.uint32), hashes.astype(np.uint32)
    for at in range(0, len(hashes), _PIECE):
        mixed = upper[at:at + _PIECE, None] * _ODD + lower[at:at + _PIECE, None]
        least = np.minimum(least, mixed.min(axis=0))
    return least.astype(np.uint16)


def _mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each of ``values``."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def descend(paths: np.ndarray, rows: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``STEPS`` steps lead from ``paths``, for the documents whose ``rows`` of ``signatures`` are there."""
    for _ in range(STEPS):
        draw = _mix(paths + _U64(1))
        twice = draw < _U64(int(SECOND * 2**64))
        paths = np.concatenate([_mix(paths + _U64(2)), _mix(paths[twice] + _U64(3))])
        rows = np.concatenate([rows, rows[twice]])
        place = (paths % _U64(PLACES)).astype(np.int64)
        paths = _mix(paths ^ signatures[rows, place].astype(_U64) << _U64(20))
    return paths, rows


def n_trees(min_similarity: float, recall: float) -> int:
    """Independent trees in which a pair of ``min_similarity`` meets with probability ``recall``."""
    lost = 0.0
    for _ in range(STEPS):
        apart = 1 - min_similarity + min_similarity * lost
        lost = (1 - SECOND) * apart + SECOND * apart**2
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def sets_of(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``n_shingles``, ``set_id`` (equal sets have equal ids, an empty one has none) and ``signature`` per document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [shingle_set(t.as_py(), shingle_words) for t in part["text"]]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["text_key"], pa.array([len(s) for s in found], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in found], pa.int64()),
                pa.array([signature(s).tobytes() if len(s) else None for s in found], pa.binary()),
            ], ["doc_id", "text_key", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        batches, f"doc_id {id_type}, text_key long, n_shingles long, set_id long, signature binary")


def _set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64))


def _branched(at_nodes: DataFrame) -> DataFrame:
    """(``path``, ``set_id``) of all nodes ``STEPS`` steps below the ``paths`` of each row with a ``signature``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            signatures = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
            rows = np.repeat(np.arange(part.num_rows), part["paths"].value_lengths().to_numpy())
            paths, rows = descend(part["paths"].flatten().to_numpy().view(_U64), rows, signatures)
            yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), part["set_id"].take(pa.array(rows))],
                                             ["path", "set_id"])

    return at_nodes.select("paths", "set_id", "signature").mapInArrow(batches, "path long, set_id long").distinct()


def _reached(left: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(member, head) for all of ``left`` that links lead to, one group after the other."""
    while len(left):
        head, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = linked(frontier[0], left)
            found, left = left[near], left[~near]
            yield from ((member, head) for member in found)
            frontier = np.concatenate([frontier[1:], found])


def _similar_signatures(min_similarity: float):
    """Links between the members of a node whose signatures may belong to similar sets."""
    margin = 4.5 * math.sqrt(min_similarity * (1 - min_similarity) / PLACES)
    enough = (min_similarity - margin) * PLACES

    def link(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        # One byte of each value tells values apart well enough here.
        short = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), PLACES, 2)[:, :, 0].copy()

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            bearable = np.minimum(sizes[others], sizes[one]) >= min_similarity * np.maximum(sizes[others], sizes[one])
            return bearable & ((short[others] == short[one]).sum(axis=1) >= enough)

        pairs = np.array(list(_reached(np.arange(len(ids)), linked)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})

    return link


def _candidate_links(sets: DataFrame, min_similarity: float, recall: float) -> DataFrame:
    """Links that join every two sets as similar as wanted, and some that are less so."""
    roots = F.array(*[F.lit(t * 1_000_003).cast("long") for t in range(n_trees(min_similarity, recall))])
    at_nodes = sets.withColumn("paths", roots)
    signed = sets.select(F.col("set_id").alias("s_id"), "signature", "n_shingles")
    links = []
    for _ in range(ROUNDS):
        paths = written(_branched(at_nodes))
        sizes = paths.groupBy(F.col("path").alias("c_path")).agg(F.count("*").alias("size")).filter("size > 1")
        met = written(paths.join(sizes, F.col("path") == F.col("c_path")).join(signed, F.col("set_id") == F.col("s_id")).select(
            "path", "size", "set_id", "signature", "n_shingles"))
        links.append(met.filter(F.col("size") <= NODE_SIZE).groupBy("path").applyInArrow(
            _similar_signatures(min_similarity), "src long, dst long"))
        at_nodes = met.filter(F.col("size") > NODE_SIZE).withColumn("paths", F.array("path"))
        if at_nodes.isEmpty():
            break
    else:
        # Sets that still aren't parted are nearly alike: one cluster, compared exactly like all others.
        head = at_nodes.groupBy(F.col("path").alias("h_path")).agg(F.min("set_id").alias("dst"))
        links.append(at_nodes.join(head, F.col("path") == F.col("h_path")).select(F.col("set_id").alias("src"), "dst"))
    return reduce(DataFrame.union, links)


def _full_sets(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """The hashes of each member's set, worked out again from the text of one of its documents."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i, text in enumerate(part["text"]):
                hashes = shingle_set(text.as_py(), shingle_words)
                yield pa.RecordBatch.from_arrays([
                    part["cluster"][i:i + 1], part["set_id"][i:i + 1], pa.array([len(hashes)], pa.int64()),
                    pa.array([hashes.tobytes()], pa.binary())], ["cluster", "set_id", "n_shingles", "hashes"])

    chosen = small_side(members.select("cluster", "set_id", F.col("first.doc_id").alias("m_doc"), F.col("first.text_key").alias("m_text")))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("m_doc")) & (F.xxhash64("text") == F.col("m_text")))
    found = texts.select("cluster", "set_id", "text").mapInArrow(
        batches, "cluster long, set_id long, n_shingles long, hashes binary")
    return written(found.dropDuplicates(["set_id"]))  # a repeated row gives its set repeatedly


def _similar_sets(min_similarity: float):
    """Links between the sets of one block that are as similar as wanted."""

    def link(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        starts = np.cumsum(sizes) - sizes
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), _U64)
        distinct, places = np.unique(hashes, return_inverse=True)
        own = np.zeros(len(distinct), dtype=np.int32)

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            own[places[starts[one]:starts[one] + sizes[one]]] = 1
            if len(others) * 4 < len(ids):
                there = np.concatenate([places[starts[i]:starts[i] + sizes[i]] for i in others])
                common = np.add.reduceat(own[there], np.cumsum(sizes[others]) - sizes[others])
            else:
                common = np.add.reduceat(own[places], starts)[others]
            own[places[starts[one]:starts[one] + sizes[one]]] = 0
            return common / (sizes[others] + sizes[one] - common) >= min_similarity

        pairs = np.array(list(_reached(np.arange(len(ids)), linked)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})

    return link


def _confirmed_links(members: DataFrame, min_similarity: float) -> DataFrame:
    """Links that join exactly the sets of each cluster which chains of similar sets connect.

    A cluster of several blocks is compared block by block first, with a few bridging sets in all
    of them. What isn't joined to its largest group by then is compared with every block.
    """
    compare, pair = _similar_sets(min_similarity), "src long, dst long"
    whole = members.groupBy(F.col("cluster").alias("w_cluster")).agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("size"))
    placed = members.join(whole, F.col("cluster") == F.col("w_cluster")).drop("w_cluster").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    bridges = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_id", F.lit(1)), F.ceil(F.col("size") / BRIDGES)) == 0)
    cells = placed.withColumn("cell", F.explode(F.when(bridges, every).otherwise(F.array("block"))))
    links = stored(cells.groupBy("cluster", "cell").applyInArrow(compare, pair))
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links)
    large = large.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
    main = large.groupBy("cluster", "group").agg(F.count("*").alias("n")).groupBy(F.col("cluster").alias("g_cluster")).agg(
        F.max_by("group", F.struct("n", "group")).alias("main"))
    apart = large.join(main, F.col("cluster") == F.col("g_cluster")).filter(F.col("group") != F.col("main"))
    parts = apart.groupBy(F.col("cluster").alias("a_cluster")).agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    columns = ["cluster", "set_id", "n_shingles", "hashes", "block", "part"]
    part = F.pmod(F.xxhash64("set_id", F.lit(2)), "parts").cast("int")
    both = large.join(parts, F.col("cluster") == F.col("a_cluster")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*columns)
    apart = apart.join(parts, F.col("cluster") == F.col("a_cluster")).withColumn("part", part).drop("block").withColumn(
        "block", F.explode(every)).select(*columns)
    cells = both.union(apart).dropDuplicates(["set_id", "block", "part"])
    return links.union(cells.groupBy("cluster", "block", "part").applyInArrow(compare, pair))


def similar_documents(docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8, recall: float = 0.99999) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of distinct shingles share at least ``min_similarity`` of
    their union; the smallest doc_id that links lead to names the group and is the one kept.
    Texts with fewer words than a shingle are one shingle. Texts that are null or without words
    have an empty set, are linked with nothing and kept. Rows with a null doc_id take part, never name a
    group that has an id, and are kept only if none of their group has one. Repeated rows come
    back as often as they are given. ``recall`` is the probability to find a pair that is just
    similar enough; every link found is confirmed on the full sets.
    """
    rows = written(sets_of(docs, shingle_words))
    sets = written(rows.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n_shingles"),
        # Ids first; null ones come last.
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")))
    clusters = connected_components(_candidate_links(sets, min_similarity, recall)).toDF("c_node", "cluster")
    members = sets.join(clusters, F.col("set_id") == F.col("c_node"))
    groups = connected_components(_confirmed_links(_full_sets(docs, members, shingle_words), min_similarity))
    labelled = sets.select("set_id", "first.doc_id").join(groups, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_id").alias("l_set"), "doc_id", F.coalesce("component", "set_id").alias("component"))
    heads = labelled.groupBy(F.col("component").alias("h_component")).agg(F.min("doc_id").alias("head"))
    labelled = labelled.join(heads, F.col("component") == F.col("h_component")).select("l_set", "head")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("head"))
    return rows.join(labelled, F.col("set_id") == F.col("l_set"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
