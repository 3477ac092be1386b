from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rentwise.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, n long"


def trie_by_hand(turns, extra=()):
    """The nodes worked out from a dictionary of all beginnings."""
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in extra:
        talks[conv] = talks.get(conv, [])
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [b for b in below if not any(m[:-1] == b for m in members if m)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(leaves), saved, digest))
    return sorted(rows, key=str)


def nodes(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def made_up_talks(seed, n):
    """Invented chat turns: few texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    return [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "hé", "no", ""]))
            for conv in range(n) for turn in range(rng.randint(1, 5))]


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_those_by_hand(spark, seed):
    turns = made_up_talks(seed, 150)
    turns += [(c, 0, "user", "the same for a third of all") for c in range(2000, 2075)]
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS).repartition(5)
    assert nodes(prefix_trie.prefix_trie(frame)) == trie_by_hand(turns)


def test_odd_rows(spark):
    turns = [(7, None, None, None), (7, 1, "user", None), (-3, None, "", ""), (None, 0, "user", "lost"), (8, 2, "user", "x" * 300_000),
             (9, 1, "user", "again"), (9, 1, "user", "again"), (10, 1, "user", "again")]
    turns += [(11, t, "user", str(t % 7)) for t in range(300)] + [(12, t, "user", str(t % 7)) for t in range(299)]
    frame = spark.createDataFrame([(*t, None, None) for t in turns], TURNS)
    more = spark.createDataFrame([(7,), (50,), (51,), (None,)], "conv_id long")
    assert nodes(prefix_trie.prefix_trie(frame, more)) == trie_by_hand(turns, [7, 50, 51])


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_splitters_are_short_and_cut_evenly():
    paths = [bytes([0]) * 16 * 5 + bytes([i]) * 16 * 4 for i in range(100)]
    splitters = prefix_trie.choose_splitters(paths, 4)
    assert [len(s) for s in splitters] == [16 * 6] * 3
    assert [sum(p < s for p in paths) for s in splitters] == [25, 50, 75]
