"""Queries over two properties made up for these tests, with expected rows worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from rentwise.plans import  portfolio
from rentwise.sources import schemas

ELM, OAK, PINE, BIRCH = "Elm Court", "Oak House", "Pine Park", "Birch Row"
VACANT, NOTICE = "Vacant-Unrented", "Notice-Unrented"
ON = datetime(2026, 8, 20)

# Unit 104 is listed twice, 102 of Oak House has no rent yet, and the last line has no label.
RENT_ROLL = [
    ("101", ELM, 1, 1.0, 600, 1200.0, 1300.0, VACANT, date(2026, 8, 1), None),
    ("102", ELM, 1, 1.0, 620, 1500.0, 1450.0, "Current", None, date(2026, 9, 20)),
    ("103", ELM, 2, 2.0, 900, 2000.0, 2100.0, "Current", None, date(2027, 3, 1)),
    ("104", ELM, 2, 2.0, 900, 1800.0, 2000.0, NOTICE, None, date(2026, 10, 15)),
    ("104", ELM, 2, 2.0, 900, 1800.0, 2000.0, NOTICE, None, date(2026, 10, 15)),
    ("101", OAK, 0, 1.0, 450, 950.0, 900.0, "Current", None, date(2026, 8, 1)),
    ("102", OAK, 2, 2.0, 900, 0.0, 2000.0, VACANT, None, None),
    (None, OAK, 2, 2.0, 900, 1000.0, 2000.0, "Current", None, None),
]
LISTINGS = [
    (PINE, "1", "1 Bed", 1.0, 600.0, 1400.0, "Available Now", ON),
    (PINE, "2", "1 Bed", 1.0, 610.0, 1300.0, "AVAILABLE", ON),
    (BIRCH, "7", "2 Beds", 2.0, 900.0, 2100.0, "Available Soon", ON),
    (BIRCH, "8", "2 Beds", 2.0, 950.0, 2300.0, "Leased", ON),
    (PINE, "3", "Studio", 1.0, 450.0, 1000.0, "VACANT", ON),
    (ELM, "103", "2 Beds", 2.0, 900.0, 2050.0, None, ON),
    (BIRCH, "9", "Loft", 1.0, 700.0, 1250.0, "Waitlist", ON),
    (BIRCH, None, "2 Beds", 2.0, 900.0, 2000.0, "Available Now", ON),
    (BIRCH, "10", "2 Beds", 2.0, 900.0, -5.0, "Available Now", ON),
]
SIGNED_LEASES = [
    (1, ELM, "101", 1330.0), (2, ELM, "104", 2160.0), (3, OAK, "102", 1900.0),
    (4, ELM, "103", 0.0), (5, ELM, "103", None), (6, PINE, "1", 1400.0), (7, None, "101", 1400.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("portfolio"))
    spark.createDataFrame(RENT_ROLL, schemas.RENT_ROLL).coalesce(1).write.parquet(f"{path}/rent_roll.parquet")
    spark.createDataFrame(LISTINGS, schemas.COMPETITION).coalesce(1).write.parquet(f"{path}/competition.parquet")
    spark.createDataFrame([(*row, None, None, None) for row in SIGNED_LEASES], schemas.SIGNED_LEASES).write.parquet(f"{path}/signed_leases.parquet")
    settings = {"spark.rentwise.property": ELM, "spark.rentwise.unitId": "104"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield path
    for key in settings:
        spark.conf.unset(key)


def test_metrics_document(spark, folder):
    figures = json.loads(portfolio.portfolio_metrics_json(spark, folder).first()[0])
    assert (figures["total_units"], figures["vacant_units"], figures["units_needing_pricing"]) == (7, 2, 4)
    assert (figures["total_revenue_potential"], figures["current_annual_revenue"]) == (111000.0, 53400.0)
    assert figures["avg_vacant_rent"] == 600.0


# (request_id, strategy, weight, max_units, property, unit_ids) and what becomes of it.
REQUESTS = [
    ((1, "revenue", None, None, ELM, ["101", "101", " 101", "999"]), (2, 2), [(ELM, "101"), (ELM, "101")]),
    ((2, "lease_up", None, None, None, ["101", "104"]), (3, 3), [(ELM, "101"), (ELM, "104"), (OAK, "101")]),
    ((3, "revenue", 0.2, 1, None, ["101", "102"]), (2, 2), [(ELM, "101"), (OAK, "101")]),
    ((4, "revenue", None, 0, None, ["101"]), (0, 0), []),
    ((5, "revenue", 0.7, 0, None, None), (4, 3), [(ELM, "101"), (ELM, "102"), (OAK, "101")]),
    ((6, "revenue", None, None, None, []), (4, 3), [(ELM, "101"), (ELM, "102"), (OAK, "101")]),
    ((7, "balanced", None, 1, None, None), (1, 1), [(ELM, "101")]),
    ((8, "balanced", 0.5, 3, None, None), (3, 2), [(ELM, "101"), (ELM, "102")]),
    ((9, "balanced", 0.5, 1, OAK, None), (1, 0), []),
    ((10, "balanced", 1.0, None, OAK, None), (2, 1), [(OAK, "101")]),
    ((11, "Revenue", None, None, None, None), "invalid_strategy", []),
    ((12, "balanced", 2.0, None, None, None), "invalid_weight", []),
]
