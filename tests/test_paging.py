"""Unit list paging: totals, next-page flag, pages past the end and refused sizes."""

from __future__ import annotations

import math

import pytest

from rentwise.plans import portfolio


def test_pages_cover_the_list(spark, sf_small):
    first = portfolio.units_page(spark, sf_small, page=1, page_size=500).collect()
    total = first[0]["total_count"]
    assert first[0]["page_count"] == math.ceil(total / 500)
    assert first[0]["has_next"] == (500 < total)
    last_page = math.ceil(total / 500)
    last = portfolio.units_page(spark, sf_small, page=last_page, page_size=500).collect()
    assert not last[0]["has_next"]
    assert len(last) == total - 500 * (last_page - 1)
    assert [r["position"] for r in last][0] == 500 * (last_page - 1) + 1
    assert portfolio.units_page(spark, sf_small, page=last_page + 1, page_size=500).count() == 0


def test_filters_narrow_the_total(spark, sf_small):
    everything = portfolio.units_page(spark, sf_small).first()["total_count"]
    vacant = portfolio.units_page(spark, sf_small, status="VACANT", needs_pricing_only=True)
    rows = vacant.collect()
    assert rows and all(r["status"] == "VACANT" and r["needs_pricing"] for r in rows)
    assert rows[0]["total_count"] < everything


@pytest.mark.parametrize("page,size", [(0, 50), (1, 0), (1, 501)])
def test_refused_paging(spark, sf_small, page, size):
    with pytest.raises(ValueError):
        portfolio.units_page(spark, sf_small, page=page, page_size=size)
