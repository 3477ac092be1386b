"""Comparables mart: the level-pruned build equals ranking every band pair."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators import comparables as cmp
from rentwise.plans.context import Inputs
from tests.conftest import rows_equal, spark_rows

RUN_TS = datetime(2026, 9, 1, 2, 0, tzinfo=timezone.utc)

UNITS = T.StructType(
    [
        T.StructField("unit_id", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("bed", T.LongType()),
        T.StructField("bath", T.DoubleType()),
        T.StructField("sqft", T.LongType()),
        T.StructField("advertised_rent", T.DoubleType()),
        T.StructField("market_rent", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("needs_pricing", T.BooleanType()),
    ]
)
COMPS = T.StructType(
    [
        T.StructField("comp_id", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("bed", T.LongType()),
        T.StructField("bath", T.LongType()),
        T.StructField("sqft", T.DoubleType()),
        T.StructField("comp_price", T.DoubleType()),
        T.StructField("is_available", T.BooleanType()),
    ]
)


def _brute(units, comps):
    return cmp.rank_and_summarise(cmp.score_pairs(cmp.all_band_pairs(units, comps)), RUN_TS)


def _pruned(units, comps):
    return cmp.unit_competitor_pairs(units, comps, RUN_TS)


def test_pruned_equals_brute_force_on_odd_rows(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    # Ranking every band pair is quadratic, so the reference side takes the units of a few
    # properties (all their odd lines) against every listing.
    names = [r["property"] for r in inputs.units.select("property").distinct()
             .orderBy("property").limit(4).collect()]
    units = inputs.units.filter(F.col("property").isin(names)).cache()
    comps = inputs.comps.cache()
    rows_equal(spark_rows(_pruned(units, comps), cmp.MART_COLUMNS),
               spark_rows(_brute(units, comps), cmp.MART_COLUMNS))


def test_ties_repeats_and_same_property_fill(spark):
    # Made-up units and listings: one floor plan shared by many listings (ties on area),
    # exact repeats, a 1.5-bath unit that can never match, a null rent, and a unit whose
    # own property supplies the fill-up listings.
    units = spark.createDataFrame(
        [
            ("101", "Alpha", 1, 1.0, 700, 1500.0, 1400.0, "VACANT", True),
            ("101", "Alpha", 1, 1.0, 700, 1500.0, 1400.0, "VACANT", True),
            ("101", "Alpha", 1, 1.0, 700, 1550.0, 1400.0, "OCCUPIED", False),
            ("101", "Beta", 1, 1.0, 700, None, None, "VACANT", False),
            ("102", "Beta", 2, 1.5, 900, 2000.0, 0.0, "NOTICE", False),
            ("103", "Gamma", 0, 1.0, 500, 0.0, 1000.0, "VACANT", True),
        ],
        UNITS,
    )
    listings = []
    for i in range(14):
        listings.append((f"Delta_{i}", "Delta", 1, 1, 700.0, 1500.0 + 10 * (i % 3), i % 2 == 0))
    listings += [("Delta_0", "Delta", 1, 1, 700.0, 1500.0, True)] * 2
    listings += [(f"Alpha_{i}", "Alpha", 1, 1, 650.0 + i, 1490.0, False) for i in range(4)]
    listings += [("Beta_9", "Beta", 2, 2, 900.0, 2000.0, True)]
    listings += [(f"Gamma_{i}", "Gamma", 0, 1, 480.0 + 10 * i, 900.0, True) for i in range(6)]
    listings += [(f"Eps_{i}", "Eps", 0, 1, 520.5, 950.0, False) for i in range(3)]
    comps = spark.createDataFrame(listings, COMPS)
    pruned = spark_rows(_pruned(units, comps), cmp.MART_COLUMNS)
    rows_equal(pruned, spark_rows(_brute(units, comps), cmp.MART_COLUMNS))
    keys = {(r[1], r[0]) for r in pruned}
    assert ("Beta", "102") not in keys
    assert max(r[cmp.MART_COLUMNS.index("comp_rank")] for r in pruned) <= 10


def test_crowded_area_and_price(spark):
    # Made-up listings: one floor plan holds them all, a third at one price, many of them our own.
    rng = random.Random(9)
    units = spark.createDataFrame(
        [(str(i), rng.choice(["Alpha", "Beta"]), 1, 1.0, 700, rng.choice([1500.0, 1503.0, 1600.0, 900.0, 0.0, None]), 1.0, "VACANT", True)
         for i in range(40)], UNITS)
    listings = [(f"{name}_{i}", name, 1, 1, 700.0, 1500.0 if i % 3 == 0 else float(rng.randint(1400, 1650)), i % 2 == 0)
                for i in range(400) for name in (rng.choice(["Alpha", "Delta", "Epsilon"]),)]
    comps = spark.createDataFrame(listings + listings[:30], COMPS)
    rows_equal(spark_rows(_pruned(units, comps), cmp.MART_COLUMNS), spark_rows(_brute(units, comps), cmp.MART_COLUMNS))


def test_no_task_sorts_a_whole_ring(spark):
    # Every window over listings is keyed by price as well, or limited before its shuffle.
    plan = cmp._first_of_each(spark.createDataFrame([], COMPS).withColumnRenamed("property", "comp_property"), ["sqft"], 10)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text


def test_summary_of_shared_comparables(spark):
    # Made-up homes of two floor plans in many properties; one property lists more homes itself than a unit has comparables.
    rng = random.Random(3)
    units = spark.createDataFrame(
        [(str(i // 8), f"House {i % 8}", 2, 2.0, rng.choice([800, 950]), rng.choice([1500.0, 1700.0]), 1.0, "VACANT", True)
         for i in range(200)] * 2 + [("1", "House 1", 2, 2.0, 800, None, 1.0, "VACANT", True)], UNITS)
    comps = spark.createDataFrame(
        [(f"{name}_{i}", name, 2, 2, rng.choice([800.0, 801.0, 940.0]), float(rng.randint(1400, 1800)), True)
         for i in range(90) for name in (rng.choice(["House 0", "House 0", "House 1", "Elsewhere"]),)], COMPS)
    rows_equal(spark_rows(cmp.unit_comp_summary(units.distinct(), comps, RUN_TS)), spark_rows(cmp.comp_summary(_brute(units.distinct(), comps))))
    rows_equal(spark_rows(cmp.unit_comp_summary(units, comps, RUN_TS)), spark_rows(cmp.comp_summary(_brute(units, comps))))
    # Lines of equal floor plan and rent share one search.
    lines = cmp._on_spots(units, comps, 10).filter("property <> 'House 0'")
    assert lines.select(*cmp.SPOT).distinct().count() < lines.select("property", *cmp.SPOT).distinct().count()


def test_search_by_stretches_of_areas(spark, monkeypatch):
    # Made-up listings of many areas, cut into small stretches; one property lists more homes than the margin holds.
    monkeypatch.setattr(cmp, "STRETCH", 15)
    monkeypatch.setattr(cmp, "MARGIN", 40)
    rng = random.Random(11)
    units = spark.createDataFrame(
        [(str(i), rng.choice(["Alpha", "Beta", "Gamma"]), rng.choice([1, 2]), 1.0, rng.choice([400, 1500, rng.randint(500, 1100)]),
          float(rng.randint(1000, 1800)), 1.0, "VACANT", True) for i in range(150)], UNITS)
    comps = spark.createDataFrame(
        [(f"{name}_{i}", name, rng.choice([1, 1, 2]), 1, rng.choice([700.0, 700.5, rng.randint(450, 1300) * 1.0]), float(rng.randint(1000, 1800)), True)
         for i in range(500) for name in (rng.choice(["Alpha", "Alpha", "Beta", *"CDEFGHIJKLMN"]),)], COMPS)
    lines = cmp._on_spots(units, comps, 10)
    assert lines.filter(F.col("own_listings") > 40).count() > 0 and lines.filter(F.col("own_listings").between(11, 20)).count() > 0
    rows_equal(spark_rows(_pruned(units, comps), cmp.MART_COLUMNS), spark_rows(_brute(units, comps), cmp.MART_COLUMNS))
    # Each listing area is searched in few stretches, however many floor plans are near it.
    _, areas = cmp._searched_listings(comps, 20)
    _, needed = cmp._stretches(units.select(*cmp.FLOOR_PLAN).distinct(), areas)
    widest = areas.agg(F.max("n")).first()[0]
    assert needed.groupBy(*cmp.LISTING_AREA).count().agg(F.max("count")).first()[0] <= (2 * 40 + widest) / 15 + 2


def test_rates_and_clustered_rows(spark):
    # Made-up homes with one line each, and one with two.
    units = spark.createDataFrame(
        [(str(i), f"House {i % 3}", 2, 2.0, 800 + 10 * (i % 4), 1500.0 + i, 1.0, "VACANT", True) for i in range(30)]
        + [("1", "House 1", 2, 2.0, 800, 1700.0, 1.0, "VACANT", True)], UNITS)
    comps = spark.createDataFrame([(f"c{i}", "Elsewhere", 2, 2, 780.0 + i, 1400.0 + 7 * i, True) for i in range(40)], COMPS)
    rows_equal(spark_rows(cmp.unit_comp_rates(units, comps, RUN_TS)), spark_rows(cmp.comp_rates(_brute(units, comps))))
    mart = cmp.unit_competitor_pairs(units, comps, RUN_TS, buckets=5)
    rows_equal(spark_rows(mart, cmp.MART_COLUMNS), spark_rows(_brute(units, comps), cmp.MART_COLUMNS))
    bucket = F.pmod(F.hash("our_property", "unit_id"), F.lit(5))
    places = mart.filter("unit_id <> '1'").select(bucket.alias("bucket"), F.spark_partition_id().alias("place")).distinct()
    assert places.count() == places.select("bucket").distinct().count()


def test_figures_are_given_to_lines_where_these_are_searched(spark):
    # Made-up homes: some have two lines, some no listing near them, and half don't need pricing.
    rng = random.Random(7)
    rows = [(str(i), f"House {i % 4}", 2, 2.0, rng.choice([800, 950, 5000]), rng.choice([1500.0, None]), 1.0, "VACANT", i % 2 == 0) for i in range(40)]
    units = spark.createDataFrame(rows + [(*row[:5], 1600.0, 1.0, "NOTICE", False) for row in rows[:6]], UNITS)
    comps = spark.createDataFrame([(f"{name}_{i}", name, 2, 2, 780.0 + 5 * i, 1400.0 + 7 * i, True)
                                   for i in range(40) for name in (rng.choice(["House 0", "Elsewhere"]),)], COMPS)
    summary = cmp.comp_summary(_brute(units, comps))
    for wanted in (None, F.col("needs_pricing")):
        found = cmp.with_comp_summary(units, comps, RUN_TS, ["advertised_rent"], wanted)
        expected = (units if wanted is None else units.filter(wanted)).select("property", "unit_id", "advertised_rent").join(
            summary, ["property", "unit_id"], "left")
        rows_equal(spark_rows(found), spark_rows(expected, found.columns))
    # Lines leave the search with their comparables: neither is moved after it.
    plan = cmp.unit_competitor_pairs(units, comps, RUN_TS)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FlatMapCoGroupsInArrow")[0]
