"""Listing history on small tables made up for these tests, with expected rows worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from rentwise.plans import history
from rentwise.sources import schemas

START = datetime(2026, 6, 1, 12)  # a Monday


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def line(listing, at, price, available="Available Now", bed="2 Beds", bath=1.0, area=900.0, name="Elm Court"):
    return (listing, name, f"#{listing}", bed, bath, area, price, available, day(at))


@pytest.fixture
def captures(spark, tmp_path):
    def write(lines):
        rows = spark.createDataFrame([*lines, *lines[:2]], schemas.LISTING_CAPTURES)  # repeated lines change nothing
        rows.write.mode("overwrite").parquet(f"{tmp_path}/listing_captures.parquet")
        return str(tmp_path)

    return write


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_price_history(spark, captures):
    folder = captures([
        line(1, 0, 1000.0, name="B"), line(1, 7, 1100.0, name=None), line(1, 14, 1000.0, name=None), line(1, 21, None, name="C"),
        line(1, 21, 0.0, name="A"), line(2, 0, 900.0, name=None), line(3, 0, -5.0)])
    assert rows(history.listing_price_history(spark, folder), "listing_id", "price") == [
        (1, 1000.0, "A", day(0), day(14), 2, None, None),
        (1, 1100.0, "A", day(7), day(7), 1, 1000.0, 10.0),
        (2, 900.0, None, day(0), day(0), 1, None, None)]


def test_elasticity(spark, captures):
    folder = captures([
        # 10 % down and leased on day 30 after it; 10 % up and still there 30 days later.
        line(1, 0, 1000.0), line(1, 7, 900.0), line(1, 37, 900.0, " LEASED "),
        line(2, 0, 1000.0), line(2, 7, 1100.0), line(2, 37, None),
        # Too large a step, no outcome yet, a change after the lease, and another unit type.
        line(3, 0, 1000.0), line(3, 7, 10000.0), line(3, 50, 10000.0),
        line(4, 0, 1000.0), line(4, 7, 990.0), line(4, 20, 990.0),
        line(5, 0, 1000.0), line(5, 7, 1000.0, "leased"), line(5, 14, 950.0), line(5, 60, 950.0),
        line(6, 0, 1000.0, bed="Loft"), line(6, 7, 950.0, bed=None), line(6, 8, 950.0, "Leased", bed=None)])
    got = rows(history.elasticity_fit(spark, folder), "unit_type")
    assert got[0] == ("2BR", 2, 0.5, pytest.approx(-0.05))
    assert got[1] == ("UNKNOWN", 1, 1.0, None)
    assert len(got) == 2
    # Pricing takes the fits from the published table, and the default where there is none.
    units = spark.createDataFrame([("2BR",), ("UNKNOWN",), ("3BR",)], "unit_type string")
    assert rows(history.with_fitted_elasticity(spark, folder, units), "unit_type") == [
        ("2BR", pytest.approx(-0.05)), ("3BR", None), ("UNKNOWN", None)]


def test_lease_up_velocity(spark, captures):
    folder = captures([
        line(1, 0, 1000.0), line(1, 10, 1000.0, "Leased"), line(2, 0, 1000.0), line(2, 40, 1000.0, "leased"),
        line(3, 0, 1300.0, area=1000.0), line(3, 29, 1300.0), line(4, 0, 700.0, area=800.0), line(4, 30, 700.0),
        # Left out: leased at once, without an area, without a price, without a bed count.
        line(5, 0, 5000.0, "Leased"), line(6, 0, 5000.0, area=0.0), line(7, 0, None), line(8, 0, 5000.0, bed="Loft")])
    # Market means: 1000 for 900 sq ft (all four), 1100 for 1000 (not 800), 900 for 800 (not 1000).
    assert rows(history.lease_up_velocity(spark, folder), "price_position") == [
        ("2BR", "ABOVE_MARKET", 1, 0, None, None, None),
        ("2BR", "AT_MARKET", 2, 2, 25.0, 25.0, 0.5),
        ("2BR", "BELOW_MARKET", 1, 0, None, None, 0.0)]


def test_market_rent_index(spark, captures):
    folder = captures([
        line(1, 0, 1000.0), line(1, 2, 1010.0), line(1, 7, 1111.0), line(2, 0, 500.0), line(2, 7, 500.0),
        line(3, 7, 9999.0), line(3, 14, 999.9), line(1, 28, 1111.0)])
    got = rows(history.market_rent_index(spark, folder), "week_start")
    ratio = pytest.approx(math.sqrt(1.1))
    index = pytest.approx(100 * math.sqrt(1.1))
    assert got == [("2BR", date(2026, 6, 1), 2, 0, None, 100.0), ("2BR", date(2026, 6, 8), 3, 2, ratio, index),
                   ("2BR", date(2026, 6, 15), 1, 0, None, index), ("2BR", date(2026, 6, 22), 0, 0, None, index),
                   ("2BR", date(2026, 6, 29), 1, 0, None, index)]


def test_own_listing_audit(spark, tmp_path):
    def unit(name, label, rent, status="Vacant-Unrented"):
        return (label, name, 2, 1.0, 900, rent, rent, status, None, None)

    spark.createDataFrame([
        unit("Elm  Court ", "12", 1500.0), unit("elm court", "12", 1600.0), unit("Elm Court", "13", 900.0, "Current"),
        unit("Elm Court", "14", 900.0)], schemas.RENT_ROLL).write.parquet(f"{tmp_path}/rent_roll.parquet")
    spark.createDataFrame([
        (name, label, "2 Beds", 1.0, 900.0, price, "x", day(at)) for name, label, price, at in [
            ("ELM COURT", " 12", 1000.0, 0), ("Elm Court", "12", 1600.0, 5), ("Elm Court", "12", 1550.0, 5),
            ("Elm Court", "13", 950.0, 1), ("Elm Court", "14", 0.0, 1), (None, "13", 900.0, 1), ("Oak", "12", 1.0, 1)]
    ], schemas.COMPETITION).write.parquet(f"{tmp_path}/competition.parquet")
    assert rows(history.own_listing_audit(spark, str(tmp_path)), "unit_id") == [
        ("elm court", "12", 3, day(5), 1600.0, [1500.0, 1600.0], True, False),
        ("elm court", "13", 1, day(1), 950.0, [900.0], False, True)]


def test_absorption(spark, captures):
    folder = captures([
        line(1, 0, 1000.0), line(1, 7, 1000.0), line(1, 15, 1000.0, "Leased"),  # leased in the third week
        line(2, 8, 1000.0), line(2, 9, None),  # gone after the second week
        line(3, 1, 1000.0, " LEASED "),  # leased when first seen: never on offer
        line(4, 20, 900.0, bed="Studio"), line(4, 27.4, 900.0, bed="Studio")])
    found = rows(history.market_absorption(spark, folder), "unit_type", "week_start")
    weeks = [date(2026, 6, 1) + timedelta(days=7 * i) for i in range(4)]
    assert found == [
        ("2BR", weeks[0], 1, 1, 0, 0, 0.0), ("2BR", weeks[1], 2, 1, 0, 1, 0.0), ("2BR", weeks[2], 1, 0, 1, 0, 1.0),
        ("2BR", weeks[3], 0, 0, 0, 0, None),
        ("STUDIO", weeks[0], 0, 0, 0, 0, None), ("STUDIO", weeks[1], 0, 0, 0, 0, None), ("STUDIO", weeks[2], 1, 1, 0, 0, 0.0),
        ("STUDIO", weeks[3], 1, 0, 0, 0, 0.0)]


def test_weeks_start_at_midnight_utc(spark, captures):
    folder = captures([line(1, 6.4, 1000.0), line(1, 6.6, 1000.0)])  # 21:36 on Sunday and 02:24 on Monday
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        found = [r.week_start for r in history.market_rent_index(spark, folder).orderBy("week_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [date(2026, 6, 1), date(2026, 6, 8)]
