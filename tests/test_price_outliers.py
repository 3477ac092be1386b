from __future__ import annotations

import pytest

from rentwise.operators.price_outliers import price_outliers

COMPS = "comp_id string, bed long, bath long, sqft double, comp_price double"


@pytest.mark.parametrize("factor", [1, 2, 1000])
def test_edges_even_numbers_and_other_currencies(spark, factor):
    rows = [("low edge", 1, 1, 85.0, 100.0), ("own", 1, 1, 100.0, 1000.0), ("high edge", 1, 1, 115.0, 150.0),
            ("repeat", 1, 1, 100.0, 150.0), ("too large", 1, 1, 115.5, 9.0), ("other bath", 1, 2, 100.0, 9.0), ("no bed", None, 1, 100.0, 9.0)]
    comps = spark.createDataFrame([(*r[:4], r[4] * factor) for r in rows], COMPS)
    got = {r.comp_id: (r.like_homes, r.typical_price / factor, r.ratio) for r in price_outliers(comps, 3).collect()}
    assert got["own"] == pytest.approx((4, 150.0, 1000 / 150))
    # Around 115.5 lie 100 (twice), 115 and itself: 9, 150, 150 and 1000.
    assert got["too large"] == pytest.approx((4, 150.0, 0.06))
    assert set(got) == {"own", "too large"}


def test_nothing_listed(spark):
    assert price_outliers(spark.createDataFrame([], COMPS), 3).count() == 0
    with pytest.raises(ValueError):
        price_outliers(spark.createDataFrame([], COMPS), 0.5)
