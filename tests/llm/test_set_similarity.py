from __future__ import annotations

import numpy as np
import pytest

from rentwise.llm import set_similarity
from .conftest import prose


def groups_by_hand(rows, n):
    """Compare the sets of all pairs and follow the links."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    heads = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), heads[g], i == heads[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def varied(seed, first_id, n, edits, length=120):
    """``n`` copies of one made-up text, each with up to ``edits`` words replaced."""
    rng = np.random.default_rng(seed)
    base = prose(seed, length).split()
    rows = []
    for i in range(n):
        words = list(base)
        for at in rng.integers(0, length, rng.integers(0, edits + 1)):
            words[at] = f"x{rng.integers(0, 10**9)}"
        rows.append((first_id + i, " ".join(words)))
    return rows


def found(docs, **settings):
    return sorted((tuple(r) for r in set_similarity.similar_documents(docs, **settings).collect()), key=str)


def test_groups_equal_those_by_hand(make_docs, odd_rows):
    shared = prose(1, 60)
    rows = odd_rows + varied(2, 100, 60, 6) + varied(3, 200, 60, 12) + varied(4, 300, 20, 2, length=9)
    rows += [(400 + i, f"{shared} {prose(500 + i, 40)}") for i in range(40)]
    rows += [(500, rows[30][1].upper()), (501, "a b c d e"), (502, "a b c d e a b c d e"), (None, rows[20][1])]
    assert found(make_docs(rows), shingle_words=4) == groups_by_hand(rows, 4)


@pytest.mark.parametrize("rounds", [1, 3])
def test_large_nodes_and_clusters_lose_no_link(make_docs, monkeypatch, rounds):
    rows = varied(7, 0, 150, 7) + varied(8, 1000, 80, 9)
    monkeypatch.setattr(set_similarity, "NODE_SIZE", 10)
    monkeypatch.setattr(set_similarity, "ROUNDS", rounds)
    monkeypatch.setattr(set_similarity, "BLOCK_SHINGLES", 2500)
    monkeypatch.setattr(set_similarity, "BRIDGES", 3)
    assert found(make_docs(rows), shingle_words=4) == groups_by_hand(rows, 4)


def test_empty_table(make_docs):
    assert found(make_docs([])) == []


def test_trees_meet_the_target_recall():
    """Sets that share just enough: simulated signatures agree at four fifths of the places."""
    rng = np.random.default_rng(5)
    n, trees = 3000, set_similarity.n_trees(0.8, 0.99)
    one = rng.integers(0, 2**16, (n, set_similarity.PLACES), dtype=np.uint16)
    other = np.where(rng.random(one.shape) < 0.8, one, rng.integers(0, 2**16, one.shape, dtype=np.uint16))
    met = np.zeros(n, dtype=bool)
    for tree in range(trees):
        ends = [set(zip(*(a.tolist() for a in set_similarity.descend(
            np.full(n, tree * 1_000_003, dtype=np.uint64), np.arange(n), s)))) for s in (one, other)]
        met[[row for _, row in ends[0] & ends[1]]] = True
    assert met.mean() > 0.98
