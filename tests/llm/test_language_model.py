from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import language_model
from rentwise.llm.language_model import PRIOR, score_texts

from .conftest import prose


def scores_by_hand(rows):
    """Read every text token by token with one dictionary of words and one of pairs."""
    tokens = [(i, held, (text or "").encode().lower().split() + [b"\n"]) for i, text, held in rows]
    single, pair = Counter(), Counter()
    for _, held, text in tokens:
        if not held:
            single.update(text)
            pair.update(zip([b"\n", *text], text))
    n, v = sum(single.values()), len(single)
    scored = []
    for i, held, text in tokens:
        base = score = 0.0
        for before, word in zip([b"\n", *text], text):
            own = (single[word] + 0.1) / (n + 0.1 * (v + 1))
            base += math.log10(own)
            score += math.log10((pair[before, word] + PRIOR * own) / (single[before] + PRIOR))
        scored.append((i, held, len(text), sum(single[w] > 0 for w in text), n, base, score))
    return sorted(scored, key=str)


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_scores_equal_those_by_hand(make_docs, odd_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "SHARD_KEYS", 100)
    short = [(i, t) for i, t in odd_rows if i != 5]
    rows = [(i, t, i == 8) for i, t in short + [(30 + i, prose(i % 7, 40)) for i in range(20)]]
    docs = make_docs([(i, t) for i, t, _ in rows]).withColumn("held_out", F.coalesce(F.col("doc_id") == 8, F.lit(False)))
    got = sorted((tuple(r) for r in score_texts(docs).collect()), key=str)
    for mine, theirs in zip(got, scores_by_hand(rows), strict=True):
        assert mine[:5] == theirs[:5]
        assert mine[5:] == pytest.approx(theirs[5:])


def test_model_beats_single_words_on_held_out_text(make_docs):
    phrases = [prose(i, 6) for i in range(30)]
    rng = np.random.default_rng(1)
    docs = make_docs([(i, " ".join(rng.choice(phrases, 20))) for i in range(300)]).withColumn("held_out", F.col("doc_id") % 10 == 0)
    held = score_texts(docs).filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert held[1] > 0.6 * held[0]


def test_probabilities_of_all_continuations_add_up_to_one(make_docs):
    training = [(1, "a b a c"), (2, "a b b"), (3, None)]
    words = ["a", "b", "c", "unseen"]
    rows = training + [(10 + i, f"a {w}") for i, w in enumerate(words)] + [(20, "a")]
    docs = make_docs(rows).withColumn("held_out", F.col("doc_id") >= 10)
    score = {r.doc_id: r for r in score_texts(docs).collect()}
    # P(w | a) for each word and for the end: divide by what is read before and after it.
    def continuation(w):
        return _conditional(training, "a", w)

    assert sum(map(continuation, ["a", "b", "c", "\n", "unseen"])) == pytest.approx(1.0)
    assert score[20].score == pytest.approx(
        math.log10(_conditional(training, "\n", "a")) + math.log10(_conditional(training, "a", "\n")))


def _conditional(training, before, word):
    texts = [(t or "").split() + ["\n"] for _, t in training]
    single = Counter(w for t in texts for w in t)
    pair = Counter(p for t in texts for p in zip(["\n", *t], t))
    own = (single[word] + 0.1) / (sum(single.values()) + 0.1 * (len(single) + 1))
    return (pair[before, word] + PRIOR * own) / (single[before] + PRIOR)


def test_empty_table(make_docs):
    assert score_texts(make_docs([]).withColumn("held_out", F.lit(False))).count() == 0
