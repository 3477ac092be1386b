"""Price cuts from files that arrive one by one, against a plain walk over all captures."""

from __future__ import annotations

import shutil
from collections import defaultdict

from rentwise.plans.context import Inputs
from rentwise.plans.history import listing_facts
from rentwise.sources import publish, tables
from rentwise.streaming import price_cuts
from tests.conftest import rows_equal, spark_rows


def expected(spark, folder):
    captures = tables.read_source(spark, folder, "listing_captures")
    facts = {r.listing_id: r for r in listing_facts(captures).collect()}
    shown = defaultdict(dict)
    for r in captures.filter("Base_Price > 0").collect():
        shown[r.listing_id][r.Scraped_At] = max(r.Base_Price, shown[r.listing_id].get(r.Scraped_At, 0))
    homes = Inputs(spark, folder).units.filter("needs_pricing AND advertised_rent IS NOT NULL").collect()
    rows = []
    for listing, prices in shown.items():
        f, times = facts[listing], sorted(prices)
        for before, at in zip(times, times[1:]):
            q, p = prices[before], prices[at]
            if 0.75 * q <= p < q and (f.leased_at is None or at < f.leased_at):
                like = [] if None in (f.bed, f.bath, f.area) or f.area <= 0 else [
                    h for h in homes if h.bed == f.bed and h.bath == f.bath and abs(h.sqft - f.area) / h.sqft <= 0.15
                    and p < h.advertised_rent <= q]
                rows.append((listing, at, q, p, 100 * (p - q) / q, len(like)))
    return rows


def test_late_captures_correct_earlier_cuts(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/rent_roll.parquet", f"{tmp_path}/rent_roll.parquet")
    captures, folder = tables.read_source(spark, odd_dir, "listing_captures"), f"{tmp_path}/listing_captures.parquet"
    # Lines are dealt out at random, so the second file holds captures between those of the first.
    for part in captures.randomSplit([0.5, 0.5], seed=2):
        part.coalesce(1).write.mode("append").parquet(folder)
        table = price_cuts.run_price_cuts(spark, str(tmp_path), root=f"{tmp_path}/jobs")
    assert publish.current_commit(spark, table)["version"] == 2
    rows = expected(spark, odd_dir)
    assert any(r[-1] for r in rows)
    rows_equal(spark_rows(publish.read_current(spark, table), price_cuts.CUT_COLUMNS), rows)


def test_query_equals_the_walk(spark, sf_small):
    rows_equal(spark_rows(price_cuts.price_cut_impact_stream(spark, sf_small)), expected(spark, sf_small))
