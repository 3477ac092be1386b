from __future__ import annotations

import numpy as np
import pytest
import xxhash

from rentwise.llm import simhash
from rentwise.llm.components import connected_components

from .conftest import prose


def print_by_hand(text):
    found = [w for w in (text or "").encode().lower().split()]
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows):
    """Follow links between all pairs of fingerprints at most three bits apart."""
    prints, group = [print_by_hand(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, f"{p:016x}", names[g]) for (i, _), p, g in zip(rows, prints, group)), key=str)


def test_groups_equal_those_by_hand(make_docs, odd_rows):
    base = prose(5, 400).split()
    near = [(50 + i, " ".join(base[:200] + [f"x{i}"] + base[200:])) for i in range(6)]
    rows = odd_rows + near + [(70, " ".join(base).upper()), (71, prose(6, 300))]
    got = [tuple(r) for r in simhash.near_duplicate_groups(make_docs(rows)).collect()]
    assert sorted(got, key=str) == groups_by_hand(rows)


def test_empty_table(make_docs):
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3])
def test_trees_lose_no_link(spark, monkeypatch, max_bits):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**64, 300, dtype=np.uint64)
    close = [s ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))) for s in seeds for _ in range(4)]
    prints = np.unique(np.concatenate([seeds, np.array(close, dtype=np.uint64)]))
    monkeypatch.setattr(simhash, "SHARD_SIZE", 100)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(frame, max_bits)).collect()}
    group = np.arange(len(prints))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= max_bits):
            group[group == group[i]] = group[j]
    signed = prints.view(np.int64)
    expected = {int(p): int(signed[group == g].min()) for p, g in zip(signed, group) if (group == g).sum() > 1}
    assert found == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201)]
    frame = spark.createDataFrame(links, "src long, dst long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}
