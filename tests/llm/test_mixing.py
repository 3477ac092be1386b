from __future__ import annotations

from collections import Counter

import pytest

from rentwise.llm import mixing
from rentwise.llm.mixing import MAX_REPEATS, mix, mixed_documents, sized


def shares_by_hand(sizes, weights=(5, 2, 1)):
    """Share all words by weight, cap, and share the excess again until nothing exceeds its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in free)
        free = {s for s in free if target[s] < 3 * sizes[s]}
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


def corpus():
    sizes = {"a": 20, "b": 400, "c": 900, "d": 35, None: 300}
    return [(1000 * k + i, "w " * 5, "en", source) for k, source in enumerate(sizes) for i in range(sizes[source] // 5)]


def test_targets_and_taken_words(make_docs):
    docs = make_docs(corpus() + [(1, None, "en", "b"), (2, "", "en", "e")])
    targets, pieces = mix(sized(docs))
    sizes = {r.source: r.source_size for r in targets.collect()}
    assert sizes == {"a": 20, "b": 400, "c": 900, "d": 35, None: 300, "e": 0}
    expected = shares_by_hand(sizes)
    taken, per_doc = Counter(), Counter()
    for r in pieces.collect():
        taken[r.source] += r.n_words
        per_doc[r.doc_id] += r.n_words
    for r in targets.collect():
        assert r.target == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - r.target) <= 1
    assert max(per_doc.values()) <= MAX_REPEATS * 5


def test_every_stretch_of_the_mix_is_near_the_targets(make_docs):
    targets, pieces = mix(sized(make_docs(corpus())))
    total = sum(r.source_size for r in targets.collect())
    first_half = Counter()
    for r in pieces.filter(f"slot < {total // 2}").collect():
        first_half[r.source] += r.n_words
    for r in targets.collect():
        assert first_half[r.source] == pytest.approx(r.target / 2, abs=6)


def test_whole_documents(make_docs):
    docs = make_docs(corpus())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += 5
    for r in mix(sized(docs))[0].collect():
        assert abs(words[r.source] - r.target) <= 5


def test_odd_rows_and_empty_table(make_docs, odd_rows):
    assert mixed_documents(make_docs([])).count() == 0
    assert mixed_documents(make_docs([(1, None), (2, "")])).count() == 0
    mixed = mixed_documents(make_docs(odd_rows))
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {i for i, _ in odd_rows}


def test_documents_follow_the_schedule(make_docs, monkeypatch):
    docs = make_docs(corpus()).coalesce(1)

    def order():
        return [r.source for r in mixed_documents(docs).collect()]

    by_golden_ratio = order()
    wanted = Counter(by_golden_ratio)
    for end in range(40, len(by_golden_ratio), 40):  # every beginning is mixed like the whole
        found = Counter(by_golden_ratio[:end])
        assert all(abs(found[s] - end * n / len(by_golden_ratio)) <= 6 for s, n in wanted.items())
    monkeypatch.setattr(mixing, "GOLDEN", 1e-4)
    assert order() != by_golden_ratio
