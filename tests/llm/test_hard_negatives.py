from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, row int, score string"


def by_hand(rows, every):
    """Score all pairs of usable rows one by one."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for n, (anchor, vector, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-score(vector, v), i, other == label) for m, (i, v, other) in enumerate(usable) if m != n)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fitting, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], VECTORS)


def mined(spark, rows, every):
    return sorted(tuple(r) for r in hn.hard_negatives(frame(spark, rows), F.col("vec_id") % every == 0).collect())


def clustered(seed, n, dims):
    """Unit vectors around a few centres that labels share."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dims))
    vectors = centres[rng.integers(0, 6, n)] + 0.7 * rng.standard_normal((n, dims))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, [float(x) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("dims", [64, 70, 5])
def test_negatives_equal_those_by_hand(spark, monkeypatch, dims):
    monkeypatch.setattr(hn, "ANCHOR_BATCH", 20)
    rows = clustered(dims, 700, dims)
    assert mined(spark, rows, 10) == by_hand(rows, 10)


def test_odd_rows(spark):
    rows = clustered(3, 60, 8)
    rows += [(100, None, 1), (None, [1.0] * 8, 1), (110, [1.0] * 8, None), (120, [math.nan] * 8, 1), (130, [math.inf] * 8, 1),
             (140, [None] + [1.0] * 7, 2), (150, [0.5] * 3, 0), (160, [], 1), (170, [0.0] * 8, 1)]
    rows += [(i, [0.25] * 8, i % 2) for i in range(200, 230)]  # ties
    rows += rows[:5]  # repeated rows
    assert mined(spark, rows, 10) == by_hand(rows, 10)


def test_empty_table(spark):
    assert mined(spark, [], 1) == []


def test_intervals_hold_every_inner_product():
    rng = np.random.default_rng(1)
    turn = hn.rotation(100)
    whole = np.zeros((300, len(turn)), dtype=np.int32)
    whole[:, :100] = rng.integers(-200, 200, (300, 100)) * rng.integers(0, 2, (300, 100))
    codes, alignments, rest = hn.sign_codes(whole.astype(float) @ turn)
    rows = hn.Coded.__new__(hn.Coded)
    rows.row = rows.id = rows.label = np.arange(300)
    rows.vector, rows.codes, rows.alignments, rows.rest = whole, codes, alignments, rest
    estimate, off = hn.Anchors(rows, turn).intervals(rows, slice(0, 300))
    true = whole.astype(np.int64) @ whole.T.astype(np.int64)
    assert (np.abs(estimate - true) <= off).all()
    assert off.mean() < 0.25 * np.diag(true).mean()
