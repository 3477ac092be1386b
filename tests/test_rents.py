"""Achievable rents: error on later leases, and what must not influence them."""

from __future__ import annotations

from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from rentwise.params import job_dir
from rentwise.plans import rents
from rentwise.plans.context import Inputs
from rentwise.sources import publish, tables
from tests.test_leases import plain

UNTIL = date(2026, 8, 1)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_later_leases_are_close(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = rents.achievable_rent(spark, folder, UNTIL).collect()
    assert len(got) == Inputs(spark, folder).units.count()
    assert all(0 < r.achievable_rent < float("inf") for r in got)
    assert all((r.gap_pct is None) == (r.advertised_rent is None) for r in got)
    homes = {}
    for r in got:
        homes.setdefault((plain(r.property), plain(r.unit_id)), []).append(r.achievable_rent)
    errors = [abs(rent - lease.Signed_Rent) / lease.Signed_Rent
              for lease in tables.read_source(spark, folder, "signed_leases").filter("Signed_Rent > 0").collect()
              if lease.Signed_On and lease.Signed_On > UNTIL
              for rent in homes.get((plain(lease.Property), plain(lease.Unit)), [])]
    assert median(errors) <= 0.06
    report = publish.read_current(spark, f"{job_dir(spark, folder, 'achievable_rent', None, UNTIL)}/errors").first()
    assert report.pairs == len(errors)
    assert report.mean_error == pytest.approx(sum(errors) / len(errors))


def test_stored_rates_are_used_again(spark, sf_small, monkeypatch):
    first = rents.achievable_rent(spark, sf_small, UNTIL).agg(F.sum("achievable_rent")).first()[0]
    monkeypatch.setattr(rents, "learn_rates", None)
    assert rents.achievable_rent(spark, sf_small, UNTIL).agg(F.sum("achievable_rent")).first()[0] == pytest.approx(first)


def test_few_leases_are_drawn_to_the_rates_above(spark):
    rows = [("a", 1, 100.0, 200.0)] * 4 + [("b", 1, 100.0, 800.0)] * 4
    homes = spark.createDataFrame(rows, "property string, bed long, sqft double, Signed_Rent double")
    units = spark.createDataFrame([("A", 1, 100), ("a ", 7, 100), ("new", 1, 100), (None, 1, 100), ("b", 1, 100)],
                                  "property string, bed long, sqft long")
    got = [r.achievable_rent for r in rents.with_achievable_rent(units.coalesce(1), rents.learn_rates(homes)).collect()]
    # Overall the lower middle value counts, 2 a square foot.
    assert sorted(got) == pytest.approx([200, 200, 200, 200, 200 * 4 ** 0.75])


def test_nothing_to_learn_from(spark, sf_small):
    with pytest.raises(ValueError, match="no lease"):
        rents.achievable_rent(spark, sf_small, date(2000, 1, 1))


def test_only_leased_homes_are_counted(spark):
    # Made-up homes, one of them leased.
    units = spark.createDataFrame([("Elm", "1", 1, 600), ("Elm", "1", 1, 600), ("Elm", "2", 1, 700)], "property string, unit_id string, bed long, sqft long")
    leases = spark.createDataFrame([("Elm", "1", None, 1200.0)], "Property string, Unit string, Signed_On date, Signed_Rent double")
    homes = rents.leased_homes(units, leases)
    assert [tuple(r) for r in homes.collect()] == [("elm", "1", None, 1200.0, 1, 600, 2)]
    assert "LeftSemi" in homes._jdf.queryExecution().executedPlan().toString()
