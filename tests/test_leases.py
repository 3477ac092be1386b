"""Lease reports against a plain walk over all homes, leases and weeks."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from rentwise.params import job_dir
from rentwise.plans import leases, portfolio
from rentwise.plans.context import Inputs
from rentwise.sources import publish, tables
from tests.conftest import rows_equal, spark_rows

AS_OF = date(2026, 9, 1)


def plain(text):
    return None if text is None else " ".join(text.lower().split(" ")).strip() if "  " not in text else plain(text.replace("  ", " "))


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def signed(spark, folder):
    found = tables.read_source(spark, folder, "signed_leases").collect()
    return [(plain(r.Property), plain(r.Unit), r) for r in found if r.Property is not None and r.Unit is not None]


def test_queue_splits_into_leased_and_open_homes(spark, folder):
    longest = {}
    for prop, unit, r in signed(spark, folder):
        if r.Lease_To and r.Lease_To > AS_OF + timedelta(days=60):
            key = (r.Lease_To, r.lease_id)
            if key > longest.get((prop, unit), ((date.min, 0), None))[0]:
                longest[prop, unit] = (key, r)
    queue = portfolio.vacant_units(spark, folder).collect()
    expected = []
    for row in queue:
        found = longest.get((plain(row.property), plain(row.unit_id)))
        if found:
            r = found[1]
            expected.append((row.property, row.unit_id, row.status, row.advertised_rent, r.lease_id, r.Lease_From, r.Lease_To, r.Signed_Rent))
    got = spark_rows(leases.leased_but_queued(spark, folder))
    assert expected
    rows_equal(got, expected)
    rest = publish.read_current(spark, f"{job_dir(spark, folder, 'work_queue', None, AS_OF)}/work_queue")
    assert sorted(r.position for r in rest.collect()) == list(range(1, len(queue) - len(expected) + 1))


def test_occupancy_ahead(spark, folder):
    days = [AS_OF + timedelta(days=7 * i) for i in range(27)]
    homes = defaultdict(set)
    for r in Inputs(spark, folder).units.collect():
        let = r.status in ("OCCUPIED", "NOTICE") and r.lease_end_date is not None
        homes[plain(r.property), plain(r.unit_id)] |= {d for d in days if let and str(r.lease_end_date)[:10] >= str(d)}
    for prop, unit, r in signed(spark, folder):
        if (prop, unit) in homes and r.Lease_From and r.Lease_To:
            homes[prop, unit] |= {d for d in days if r.Lease_From <= d <= r.Lease_To}
    expected = []
    for prop in {p for p, _ in homes}:
        let = [weeks for (p, _), weeks in homes.items() if p == prop]
        for i, day in enumerate(days):
            before = days[max(i - 1, 0)]
            under = sum(day in weeks for weeks in let)
            expected.append((prop, day, len(let), under, under / len(let), sum(before in w and day not in w for w in let),
                             sum(before not in w and day in w for w in let)))
    rows_equal(spark_rows(leases.committed_occupancy(spark, folder)), expected)
