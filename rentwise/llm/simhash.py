"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A document's fingerprint has a bit set if more than half of its shingle hashes have it.
Two fingerprints within ``max_bits`` differ by at most ``max_bits // 2`` in one of their
halves, so each half gets a vantage-point tree of its own with that smaller radius.

A tree of bounded depth, fitted on a bounded sample, deals the distinct fingerprints into
shards: each node splits them by their Hamming distance to a vantage point, and those within
the radius of the boundary go to both sides. By the triangle inequality no pair within the
radius is ever separated. Inside a shard the same splitting goes on in memory, and the
remaining leaves are compared exactly on all bits. A shard returns a spanning forest of the
links it finds, at most one row per fingerprint, however many copies link to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored
from rentwise.llm.components import connected_components

#: Fingerprints sampled to fit the shard tree, and how many a shard should hold.
SAMPLE_SIZE = 1 << 17
SHARD_SIZE = 20_000
_LEAF = 192
_BLOCK = 1 << 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A to Z) words of ``text`` in shingles; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    counts = np.zeros((8, 256), dtype=np.int64)
    for at in range(0, n, _BLOCK):
        columns = [found[at + i:at + i + min(_BLOCK, n - at)] for i in range(shingle_words)] \
            if len(found) >= shingle_words else None
        shingles = map(b" ".join, zip(*columns)) if columns else [b" ".join(found)]
        hashes = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
        places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BYTE_BITS).ravel() * 2 > n
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc_id``, ``fingerprint``) per document, the fingerprint as a signed 64-bit number."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in part["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {id_type}, fingerprint long")


def _half(prints: np.ndarray, half: int) -> np.ndarray:
    return (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)


def _sides(distances: np.ndarray, cut: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Who goes inside and outside of ``cut``. Pairs across the boundary meet on the outside."""
    return distances <= cut, distances > cut - radius


def fit_tree(sample: np.ndarray, radius: int, depth: int, seed: int = 0) -> list | None:
    """Nested ``[vantage point, cut, inside, outside]`` over 32-bit values, or None for a shard."""
    if depth == 0 or len(sample) < 2:
        return None
    vantage = np.random.default_rng(seed).choice(sample)
    distances = np.bitwise_count(sample ^ vantage)
    cut = int(np.median(distances))
    inside, outside = _sides(distances, cut, radius)
    if inside.all() or outside.all():
        return None
    return [int(vantage), cut, fit_tree(sample[inside], radius, depth - 1, 2 * seed + 1),
            fit_tree(sample[outside], radius, depth - 1, 2 * seed + 2)]


def _deal(tree: list | None, values: np.ndarray, rows: np.ndarray, radius: int, shard: int = 1):
    """(shard number, row numbers) of every shard of ``tree`` that ``values`` fall into."""
    if tree is None or not len(rows):
        if len(rows):
            yield shard, rows
        return
    vantage, cut, inner, outer = tree
    inside, outside = _sides(np.bitwise_count(values[rows] ^ np.uint32(vantage)), cut, radius)
    yield from _deal(inner, values, rows[inside], radius, 2 * shard)
    yield from _deal(outer, values, rows[outside], radius, 2 * shard + 1)


def _find(parents: np.ndarray, i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def _near(prints: np.ndarray, some: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of ``others``, how many of ``some`` lie within ``max_bits``."""
    near = np.zeros(len(others), dtype=np.int64)
    for at in range(0, len(some), _LEAF):
        block = prints[some[at:at + _LEAF], None]
        near += (np.bitwise_count(block ^ prints[None, others]) <= max_bits).sum(axis=0)
    return near


def _link(prints: np.ndarray, rows: np.ndarray, max_bits: int, parents: np.ndarray) -> None:
    """Join all of ``rows`` that chains of links connect, going outwards from one at a time."""
    left = rows[_near(prints, rows, rows, max_bits) > 1]
    while len(left):
        head, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = _near(prints, reached, left, max_bits) > 0
            reached, left = left[near], left[~near]
            for i in reached:
                a, b = _find(parents, head), _find(parents, i)
                parents[max(a, b)] = min(a, b)


def spanning_links(prints: np.ndarray, half: int, radius: int, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint of a shard the place of its group's representative."""
    values, parents = _half(prints, half), np.arange(len(prints))
    prints = prints.view(np.uint64)  # counting bits of signed numbers would drop the sign first
    todo = [np.arange(len(prints))]
    while todo:
        rows = todo.pop()
        if len(rows) > _LEAF:
            # Fingerprints come in no order, so the first is a random vantage point.
            distances = np.bitwise_count(values[rows] ^ values[rows[0]])
            inside, outside = _sides(distances, int(np.median(distances)), radius)
            # Points too close to be split are compared with each other as they are.
            if max(inside.sum(), outside.sum()) < 0.9 * len(rows):
                todo += [rows[inside], rows[outside]]
                continue
        _link(prints, rows, max_bits, parents)
    return np.array([_find(parents, i) for i in range(len(prints))])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that join all fingerprints within ``max_bits`` of each other."""
    n = distinct.count()
    radius = max_bits // 2
    depth = max(0, int(np.ceil(np.log2(max(1, n / SHARD_SIZE)))))
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE) if depth else distinct.limit(0)
    seen = sample.toArrow()["fingerprint"].to_numpy()
    trees = [fit_tree(_half(seen, half), radius, min(depth, 12)) for half in (0, 1)]

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = part["fingerprint"].to_numpy()
            for half, tree in enumerate(trees):
                for shard, rows in _deal(tree, _half(prints, half), np.arange(len(prints)), radius):
                    yield pa.RecordBatch.from_pydict({
                        "shard": np.full(len(rows), 2 * shard + half), "fingerprint": prints[rows]})

    def link(key: tuple, table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy()
        heads = spanning_links(prints, key[0].as_py() % 2, radius, max_bits)
        linked = heads != np.arange(len(prints))
        return pa.table({"src": prints[linked], "dst": prints[heads[linked]]})

    dealt = distinct.mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(link, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the smallest
    doc_id that links lead to names the group. Letters A to Z count without case. Texts with
    fewer words than a shingle are one shingle; null, empty and blank texts have fingerprint
    0 and link like any other. Rows with a null doc_id take part and never name a group that
    has another member. Repeated rows come back as often as they are given.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        F.col("fingerprint").alias("l_print"), "first_doc",
        F.coalesce("component", "fingerprint").alias("component"))
    heads = labelled.groupBy(F.col("component").alias("h_component")).agg(F.min("first_doc").alias("component_id"))
    labelled = labelled.join(heads, F.col("component") == F.col("h_component"))
    return prints.join(labelled, F.col("fingerprint") == F.col("l_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
