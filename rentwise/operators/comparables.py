"""Comparables mart: each unit's best-matching competitor listings, ranked, with set statistics.

A unit pairs with a listing of equal bedrooms and bathrooms whose area lies within 15 %
of the unit's (``|our_sqft - comp_sqft| / our_sqft <= 0.15``). Pairs of one unit key
``(our_property, unit_id)`` rank by similarity (listings of another property first), area
gap, price gap and then every other pair column, and the first ten are kept.

Joining every unit with every listing in its band is quadratic: bedroom and bathroom
counts take few values, so the candidate pairs grow with the product of the two tables.
The build instead looks only as far as ten comparables can lie:

1. The listings of equal bedrooms and bathrooms are counted by area and cut into *stretches* of
   neighbouring areas, with a margin of further listings on either side. Every floor plan is
   searched in one stretch, so the work grows with the number of lines, not of pairs.
2. In its stretch, a line's rent is looked up among the prices of the nearest areas
   (``nearest_listings``).
3. A property with so many listings of its own that they could fill the margin needs to look
   further. For its floor plans alone, the listings of each area in the band are counted
   (``candidate_levels``), and only areas that can reach the top ten are searched.

Many unit lines have the same comparables: those of equal bedrooms, bathrooms, area and rent,
unless their property has many listings of its own. The search runs once for each such
*spot*. It keeps more listings than a line needs, so that each property can pass over its own,
and every line takes its first ten from there. Lines travel to the search once and leave it with
their comparables, which are never moved. Only unit keys with several lines rank their pairs together.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.nearest_listings import LISTING, lines_with_listings
from rentwise.sources.shared import looked_up, stored

TOP_K = 10
AREA_BAND = 0.15
SCORE_OTHER_PROPERTY = 100
SCORE_SAME_PROPERTY = 90
# Width of the log-area bins of the band join: a band of +-15 % spans ln(1.15/0.85) = 0.30.
LOG_BIN_WIDTH = 0.1
_BIN_MARGIN = 1e-6

MART_COLUMNS = [
    "unit_id", "our_property", "bed", "bath", "our_sqft", "advertised_rent", "market_rent",
    "status", "needs_pricing", "comp_id", "comp_property", "comp_sqft", "comp_price",
    "is_available", "sqft_delta_pct", "price_gap_pct", "similarity_score", "comp_rank",
    "total_comps", "avg_comp_price", "median_comp_price", "min_comp_price", "max_comp_price",
    "comp_price_stddev", "created_at",
]
PAIR_COLUMNS = MART_COLUMNS[:17]
UNIT_KEY = ["our_property", "unit_id"]


def sqft_delta(our_sqft: Column, comp_sqft: Column) -> Column:
    return F.abs(our_sqft - comp_sqft) / our_sqft


def price_gap(comp_price: Column, rent: Column) -> Column:
    """Gap of a listing's price to a positive rent, in percent of the rent."""
    return (comp_price - rent) / rent * 100


def _log_bin(area: Column) -> Column:
    return F.floor(F.log(area) / LOG_BIN_WIDTH).cast("int")


# Relative area gap searched first; profiles that find enough listings within it are
# decided without looking at the rest of their band.
NARROW_BAND = 0.02
PROFILE = ["p_property", "p_bed", "p_bath", "p_sqft"]


def _unit_profiles(units: DataFrame) -> DataFrame:
    """Distinct (property, bed, bath, sqft) of the units."""
    return units.select(
        F.col("property").alias("p_property"),
        F.col("bed").alias("p_bed"),
        F.col("bath").alias("p_bath"),
        F.col("sqft").alias("p_sqft"),
    ).distinct()


def _band_bins_of(area: Column, band: float) -> Column:
    low = F.floor((F.log(area * (1 - band)) - _BIN_MARGIN) / LOG_BIN_WIDTH).cast("int")
    high = F.floor((F.log(area * (1 + band)) + _BIN_MARGIN) / LOG_BIN_WIDTH).cast("int")
    return F.sequence(low, high)


def _level_counts(profiles: DataFrame, comps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number of listings of equal bed, bath and area, in all and for each property of the ``profiles``."""
    level = [F.col("bed").alias("l_bed"), F.col("bath").cast("double").alias("l_bath"), F.col("sqft").alias("l_sqft")]
    names = looked_up(profiles.select(F.col("p_property").alias("property")).distinct())
    own = comps.join(names, "property", "left_semi")
    return tuple(
        listings.groupBy(*level, *of).agg(F.count(F.lit(1)).alias("n")).withColumn("l_bin", _log_bin(F.col("l_sqft")))
        for listings, of in ((comps, []), (own, [F.col("property").alias("l_property")])))


def _profiles_in_band(profiles: DataFrame, levels: DataFrame, own_levels: DataFrame, band: float = AREA_BAND) -> DataFrame:
    """Listing counts within ``band`` of each unit profile, per listing area.

    One row per (profile, area) with ``n_other`` = listings of that area; plus, for areas
    holding listings of the profile's own property, a correction row moving those
    listings from ``n_other`` to ``n_same``. Sums over the rows of an area give the
    other-property and same-property listing counts at that area.
    """
    binned = profiles.withColumn("bin", F.explode(_band_bins_of(F.col("p_sqft"), band)))
    delta = sqft_delta(F.col("p_sqft"), F.col("l_sqft"))
    same_group = (
        (F.col("p_bed") == F.col("l_bed"))
        & (F.col("p_bath") == F.col("l_bath"))
        & (F.col("bin") == F.col("l_bin"))
    )
    within = (delta <= band) & (delta <= AREA_BAND)
    profile = [F.col(c) for c in PROFILE]
    every = binned.join(levels, same_group & within).select(
        *profile, "l_sqft", delta.alias("delta"),
        F.col("n").alias("n_other"), F.lit(0).cast("bigint").alias("n_same"),
        F.lit(True).alias("area_row"),
    )
    own = binned.join(
        own_levels, same_group & (F.col("p_property") == F.col("l_property")) & within
    ).select(
        *profile, "l_sqft", delta.alias("delta"),
        (-F.col("n")).alias("n_other"), F.col("n").alias("n_same"),
        F.lit(False).alias("area_row"),
    )
    return every.unionByName(own)


def plans_with_listings(units: DataFrame, comps: DataFrame) -> DataFrame:
    """Distinct ``bed, bath, sqft`` of the units with at least one listing in their band: the next smaller or larger one."""
    plans = units.select("bed", "bath", F.col("sqft").cast("double").alias("sqft")).distinct()
    areas = comps.select("bed", F.col("bath").cast("double").alias("bath"), "sqft").distinct().withColumn("area", F.col("sqft"))
    by_area = Window.partitionBy("bed", "bath").orderBy("sqft")
    below = F.max("area").over(by_area.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.min("area").over(by_area.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    nearest = plans.unionByName(areas, allowMissingColumns=True).select("bed", "bath", "sqft", "area", below.alias("below"), above.alias("above"))
    gap = F.least(sqft_delta(F.col("sqft"), F.col("below")), sqft_delta(F.col("sqft"), F.col("above")))
    return nearest.filter(F.col("area").isNull() & (gap <= AREA_BAND)).select("bed", "bath", "sqft")


def _rank_areas(in_band: DataFrame, top_k: int) -> DataFrame:
    running = Window.partitionBy(*PROFILE).orderBy("delta").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peers = Window.partitionBy(*PROFILE, "delta")
    area = Window.partitionBy(*PROFILE, "l_sqft")
    whole = Window.partitionBy(*PROFILE)
    ranked = in_band.select(
        *PROFILE, "l_sqft", "area_row",
        (F.sum("n_other").over(running) - F.sum("n_other").over(peers)).alias("other_before"),
        (F.sum("n_same").over(running) - F.sum("n_same").over(peers)).alias("same_before"),
        F.sum("n_other").over(whole).alias("other_total"),
        F.sum("n_other").over(area).alias("area_other"),
        F.sum("n_same").over(area).alias("area_same"),
    )
    same_needed = F.greatest(F.lit(top_k) - F.col("other_total"), F.lit(0))
    return ranked.select(
        "*",
        ((F.col("area_other") > 0) & (F.col("other_before") < top_k)).alias("keep_other"),
        ((F.col("area_same") > 0) & (F.col("same_before") < same_needed)).alias("keep_same"),
    )


def candidate_levels(units: DataFrame, comps: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Listing areas that can reach the top ``top_k`` of some unit profile.

    Returns the profile ``p_property, p_bed, p_bath, p_sqft``, the listing area ``l_sqft``
    and two flags: ``keep_other`` (its other-property listings may rank) and
    ``keep_same`` (its same-property listings may fill up the ranking), with the counts
    ``other_before``, ``area_other`` and ``area_same`` behind them.

    The search runs in two passes. A profile with ``top_k`` other-property listings within
    ``NARROW_BAND`` is decided by that narrow search alone: every area before its
    threshold lies inside it, and no same-property fill-up is needed. Only the remaining
    profiles search their whole band.
    """
    profiles = stored(_unit_profiles(units))
    columns = [*PROFILE, "l_sqft", "keep_other", "keep_same", "other_before", "area_other",
               "area_same"]
    counts = [stored(levels) for levels in _level_counts(profiles, comps)]
    narrow = _rank_areas(_profiles_in_band(profiles, *counts, NARROW_BAND), top_k)
    decided = narrow.filter(F.col("other_total") >= top_k)
    settled = decided.select(*PROFILE).distinct().toDF(*[f"s_{c}" for c in PROFILE])
    # The property may be missing.
    same = [F.col(c).eqNullSafe(F.col(f"s_{c}")) if c == "p_property" else F.col(c) == F.col(f"s_{c}") for c in PROFILE]
    rest = profiles.join(settled, reduce(and_, same), "left_anti")
    wide = _rank_areas(_profiles_in_band(rest, *counts, AREA_BAND), top_k)
    keep = F.col("area_row") & (F.col("keep_other") | F.col("keep_same"))
    return decided.filter(keep).select(*columns).unionByName(wide.filter(keep).select(*columns))


def _first_of_each(listings: DataFrame, group: list[str], top_k: int) -> DataFrame:
    """The listings of each ``group`` that can be among the first ``top_k`` of other properties.

    In tie order, a property has no use for more than its first ``top_k`` listings, and a unit
    passes over those of its own property only; so ``top_k`` of them may precede the last one
    needed. Both limits are applied before the shuffle too, so a crowded group isn't gathered.
    """
    ties = [c for c in ("comp_id", "comp_property", "comp_price", "is_available") if c not in group]
    in_property = F.row_number().over(Window.partitionBy(*group, "comp_property").orderBy(*ties))
    first = listings.withColumn("place", in_property).filter(F.col("place") <= top_k).drop("place")
    overall = F.row_number().over(Window.partitionBy(*group).orderBy(*ties))
    return first.withColumn("place", overall).filter(F.col("place") <= 2 * top_k).drop("place")


def score_pairs(pairs: DataFrame, *keep: str) -> DataFrame:
    rent = F.col("advertised_rent")
    return pairs.select(
        "unit_id", "our_property", "bed", "bath", "our_sqft", "advertised_rent", "market_rent",
        "status", "needs_pricing", "comp_id", "comp_property", "comp_sqft", "comp_price",
        "is_available",
        sqft_delta(F.col("our_sqft"), F.col("comp_sqft")).alias("sqft_delta_pct"),
        F.when(rent > 0, price_gap(F.col("comp_price"), rent)).alias("price_gap_pct"),
        F.when(F.col("our_property") != F.col("comp_property"), F.lit(SCORE_OTHER_PROPERTY))
        .otherwise(F.lit(SCORE_SAME_PROPERTY))
        .alias("similarity_score"),
        *keep,
    )


def rank_order() -> list[Column]:
    """Total order of the pairs of one unit key."""
    ties = [F.col(c).asc_nulls_first() for c in PAIR_COLUMNS]
    return [
        F.col("similarity_score").desc(),
        F.col("sqft_delta_pct").asc(),
        F.abs(F.col("price_gap_pct")).asc_nulls_first(),
        *ties,
    ]


def rank_and_summarise(scored: DataFrame, run_ts: datetime, top_k: int = TOP_K) -> DataFrame:
    """Keep the first ``top_k`` pairs per unit key and add the comp-set statistics."""
    ranking = Window.partitionBy(*UNIT_KEY).orderBy(*rank_order())
    kept = scored.withColumn("comp_rank", F.row_number().over(ranking)).filter(
        F.col("comp_rank") <= top_k
    )
    whole = Window.partitionBy(*UNIT_KEY)
    price = F.col("comp_price")
    return kept.select(
        *PAIR_COLUMNS,
        "comp_rank",
        F.count(F.lit(1)).over(whole).alias("total_comps"),
        F.avg(price).over(whole).alias("avg_comp_price"),
        F.percentile(price, 0.5).over(whole).alias("median_comp_price"),
        F.min(price).over(whole).alias("min_comp_price"),
        F.max(price).over(whole).alias("max_comp_price"),
        F.stddev_samp(price).over(whole).alias("comp_price_stddev"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


# What the comparables of a unit line depend on. The property counts only where it has many listings itself.
SPOT = ["spot_property", "bed", "bath", "sqft", "rent"]
FLOOR_PLAN = ["bed", "bath", "sqft"]
LISTING_AREA = ["bed", "bath", "comp_sqft"]
# Listings that are searched together, and how many more on either side of them belong to the search.
STRETCH = 20_000
MARGIN = 5_000
# Listings of one area beyond which equally priced ones are thinned out first.
CROWDED = 200_000


# What ranking the pairs of a unit line needs to know of it.
LINE = ["unit_id", "property", "bed", "bath", "sqft", "advertised_rent", "market_rent", "status", "needs_pricing"]


def _on_spots(units: DataFrame, comps: DataFrame, top_k: int, *more: str) -> DataFrame:
    """Unit lines, with ``more`` columns, and the ``SPOT`` they share with all lines of equal comparables.

    ``own_listings`` counts those of the spot's property, if it has one.
    """
    names = looked_up(units.select(F.xxhash64("property").alias("name")).distinct())
    own = comps.withColumn("name", F.xxhash64("property")).join(names, "name", "left_semi").groupBy(
        "property", "bed", F.col("bath").cast("double").alias("bath")).agg(
        F.count(F.lit(1)).alias("own_listings")).filter(F.col("own_listings") > top_k)
    own = looked_up(own.withColumn("spot_property", F.col("property")))
    rent = F.col("advertised_rent")
    lines = units.select(*dict.fromkeys([*LINE, *more]), F.when(rent > 0, rent).otherwise(F.lit(0.0)).alias("rent"))
    return lines.join(own, ["property", "bed", "bath"], "left")


def _area_counts(listings: DataFrame) -> DataFrame:
    return stored(listings.groupBy(*LISTING_AREA).agg(F.count(F.lit(1)).alias("n")))


def _searched_listings(comps: DataFrame, top_k: int) -> tuple[DataFrame, DataFrame]:
    """The listings that can be comparables, and their number per ``LISTING_AREA``."""
    listings = comps.select(
        "comp_id", F.col("property").alias("comp_property"), "bed", F.col("bath").cast("double").alias("bath"),
        F.col("sqft").alias("comp_sqft"), "comp_price", "is_available")
    areas = _area_counts(listings)
    crowded = areas.filter(F.col("n") > CROWDED).drop("n")
    if crowded.isEmpty():
        return listings, areas
    crowded = looked_up(crowded)
    thinned = stored(_first_of_each(listings.join(crowded, LISTING_AREA, "left_semi"), [*LISTING_AREA, "comp_price"], top_k))
    return (listings.join(crowded, LISTING_AREA, "left_anti").unionByName(thinned),
            areas.join(crowded, LISTING_AREA, "left_anti").unionByName(_area_counts(thinned)))


def _stretches(plans: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where to search: the ``stretch`` of each floor plan, and those in which each listing area is needed.

    A floor plan's place is the number of listings with smaller areas. Its stretch holds at least the
    ``MARGIN`` listings before that place and as many from there on, or all there are.
    """
    before = Window.partitionBy("bed", "bath").orderBy("comp_sqft")
    placed = stored(areas.withColumn("end", F.sum("n").over(before)))
    # At equal areas, floor plans come before the listings.
    smaller = Window.partitionBy("bed", "bath").orderBy("sqft", "is_area").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    homes = plans.select(*FLOOR_PLAN, F.lit(False).alias("is_area")).unionByName(
        placed.select("bed", "bath", F.col("comp_sqft").alias("sqft"), F.lit(True).alias("is_area"), "end"), allowMissingColumns=True)
    homes = looked_up(homes.withColumn("place", F.coalesce(F.max("end").over(smaller), F.lit(0))).filter(~F.col("is_area")).select(
        *FLOOR_PLAN, F.floor(F.col("place") / STRETCH).alias("stretch")))
    first, last = F.col("end") - F.col("n") - MARGIN, F.col("end") - 1 + MARGIN
    needed = placed.select(*LISTING_AREA, F.explode(F.sequence(
        F.floor(F.greatest(first, F.lit(0)) / STRETCH), F.floor(last / STRETCH))).alias("stretch"))
    return homes, looked_up(needed.join(homes.select("bed", "bath", "stretch").distinct(), ["bed", "bath", "stretch"], "left_semi"))


def _stretches_of_levels(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same for floor plans whose listing areas are known from ``candidate_levels``."""
    plan = [F.col(f"p_{c}").alias(c) for c in FLOOR_PLAN]
    areas = levels.groupBy(*plan[:2], "l_sqft").agg(F.max(F.col("area_other") + F.col("area_same")).alias("n"))
    before = Window.partitionBy("bed", "bath").orderBy("l_sqft")
    numbered = areas.select("bed", "bath", "l_sqft", F.floor((F.sum("n").over(before) - F.col("n")) / STRETCH).alias("stretch"))
    homes = stored(levels.groupBy(*plan).agg(F.min("l_sqft").alias("l_sqft")).join(numbered, ["bed", "bath", "l_sqft"]).drop("l_sqft"))
    needed = levels.select(*plan, "l_sqft").distinct().join(homes, FLOOR_PLAN).select(
        "bed", "bath", F.col("l_sqft").alias("comp_sqft"), F.col("stretch").alias("stretch")).distinct()
    return looked_up(homes), looked_up(needed)


STRETCH_KEY = ["bed", "bath", "stretch"]


def _where_to_search(lines: DataFrame, comps: DataFrame, top_k: int) -> tuple[DataFrame, DataFrame]:
    """The ``stretch`` of each floor plan of the ``lines``, and the listings that belong to each stretch.

    A property with at most ``top_k`` listings of its own passes over no more than these, so
    the first ``top_k`` of other properties are among the first ``2 * top_k``; if there are fewer, all are.
    Any other property finds enough within the ``MARGIN``, unless its own listings could fill that (``large``).
    Only then are the listing areas within reach counted for each of its floor plans. Their stretches have negative numbers.
    """
    listings, areas = _searched_listings(comps, 2 * top_k)
    homes, needed = _stretches(lines.filter("not large").select(*FLOOR_PLAN).distinct(), areas)
    homes = homes.withColumn("large", F.lit(False))
    large = stored(lines.filter("large").select(*SPOT).distinct())
    if not large.isEmpty():
        levels = stored(candidate_levels(large.withColumn("property", F.col("spot_property")), comps, 2 * top_k))
        number = -1 - F.col("stretch")
        large_homes, large_needed = (found.withColumn("stretch", number) for found in _stretches_of_levels(levels))
        homes = looked_up(homes.unionByName(large_homes.withColumn("large", F.lit(True))))
        needed = looked_up(needed.unionByName(large_needed))
    return homes, listings.join(needed, LISTING_AREA)


def _with_first_comps(lines: DataFrame, homes: DataFrame, known: DataFrame, columns: list[str], top_k: int) -> DataFrame:
    """``columns`` of the unit lines with their first ``top_k`` comparables in ranking order as ``first``, null if none."""
    near = f"array<struct<{', '.join(f'{c}: {t}' for c, t in known.select(*LISTING).dtypes)}>>"
    line = ", ".join(f"{c}: {t}" for c, t in lines.select(*columns).dtypes)

    def search(asked: pa.Table, listings: pa.Table) -> pa.Table:
        return lines_with_listings(asked, listings, top_k, AREA_BAND, columns)

    # The search takes long for few bytes, so small partitions stay apart.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = lines.join(homes, [*FLOOR_PLAN, "large"], "left").select(*dict.fromkeys([*columns, *SPOT, "stretch"]))
    found = asked.repartition(tasks, *STRETCH_KEY).groupBy(*STRETCH_KEY).cogroup(
        known.repartition(tasks, *STRETCH_KEY).groupBy(*STRETCH_KEY)).applyInArrow(search, f"near {near}, lines array<struct<{line}>>")
    own = F.col("property")
    ordered = F.concat(F.filter("near", lambda c: c["comp_property"] != own), F.filter("near", lambda c: c["comp_property"] == own))
    return found.select("near", F.explode("lines").alias("line")).select("line.*", "near").select(
        *columns, F.slice(ordered, 1, top_k).alias("first"))


def _price_statistics(prices: Column) -> dict[str, Column]:
    """Statistics of an array of prices, as the aggregates of the same names give them."""
    n, base = F.size(prices), prices[0]

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    # Distances from one of the prices, so that equal prices have no deviation at all.
    shift = total(F.transform(prices, lambda x: x - base)) / n
    squares = total(F.transform(prices, lambda x: (x - base - shift) * (x - base - shift)))
    in_order = F.array_sort(prices)
    middle = [F.get(in_order, F.floor((n - 1) / 2).cast("int")), F.get(in_order, F.floor(n / 2).cast("int"))]
    return {
        "total_comps": n.cast("bigint"),
        "avg_comp_price": total(prices) / n,
        "median_comp_price": 0.5 * middle[0] + 0.5 * middle[1],
        "min_comp_price": F.array_min(prices),
        "max_comp_price": F.array_max(prices),
        "comp_price_stddev": F.when(n > 1, F.sqrt(squares / (n - 1))),
    }


def _comp_sets(units: DataFrame, comps: DataFrame, top_k: int, columns: list[str] = LINE,
               wanted: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines with their first comparables: those that are their unit key's only line, and the others.

    The former have the ``columns``, and only those ``wanted`` are searched. The third table has the hashed keys of the latter.
    """
    key = F.xxhash64("property", "unit_id")
    # Equal hashes of different keys do no harm: ranking together is right for single lines too.
    repeated = looked_up(units.groupBy(key.alias("key")).count().filter("count > 1").select("key", F.lit(True).alias("several")))
    asked = units.withColumn("wanted", F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False)))
    # Bounds the search for all others, whose margin holds enough listings of other properties.
    large = F.coalesce(F.col("own_listings") > MARGIN - 2 * top_k, F.lit(False))
    lines = _on_spots(asked, comps, top_k, *columns, "wanted").withColumn("large", large).withColumn("key", key).join(
        repeated, "key", "left").filter("wanted or several")
    where = _where_to_search(lines, comps, top_k)
    return (_with_first_comps(lines.filter("several is null"), *where, columns, top_k),
            _with_first_comps(lines.filter("several"), *where, LINE, top_k).filter("first is not null"), repeated)


def _as_pairs(lines: DataFrame) -> DataFrame:
    """Unit lines under the names that their columns have in the mart."""
    return lines.withColumnsRenamed({"property": "our_property", "sqft": "our_sqft"})


def _ranked_together(several: DataFrame, run_ts: datetime, top_k: int) -> DataFrame:
    """Mart rows of keys with several lines, whose comparables rank together."""
    pairs = _as_pairs(several.withColumn("comp", F.explode("first")).select(*LINE, *[f"comp.{c}" for c in LISTING]))
    return rank_and_summarise(score_pairs(pairs), run_ts, top_k)


def unit_competitor_pairs(units: DataFrame, comps: DataFrame, run_ts: datetime,
                          top_k: int = TOP_K, buckets: int | None = None) -> DataFrame:
    """The comparables mart: ``top_k`` ranked listings per unit key with comp-set statistics.

    With ``buckets``, rows come clustered by unit key; the lines are moved there before they become many rows.
    """
    single, several, _ = _comp_sets(units, comps, top_k)
    single = _as_pairs(single.filter("first is not null"))
    if buckets:
        single = single.repartition(buckets, *UNIT_KEY)
    statistics = _price_statistics(F.col("prices"))
    sets = single.withColumn("prices", F.col("first.comp_price")).select(
        "*", *[value.alias(name) for name, value in statistics.items()])
    pairs = sets.select("*", F.posexplode("first").alias("place", "comp")).select("*", *[f"comp.{c}" for c in LISTING])
    rows = score_pairs(pairs, "place", *statistics).select(
        *PAIR_COLUMNS, (F.col("place") + 1).alias("comp_rank"), *statistics, F.lit(run_ts).cast("timestamp").alias("created_at"))
    return rows.unionByName(_ranked_together(several, run_ts, top_k))


def _summary() -> dict[str, Column]:
    """The figures of ``comp_summary`` for the comparables ``first`` of a line."""
    statistics = _price_statistics(F.col("first.comp_price"))
    statistics.pop("comp_price_stddev")
    others = F.size(F.filter("first", lambda c: c["comp_property"] != F.col("property")))
    similarity = (others * SCORE_OTHER_PROPERTY + (F.size("first") - others) * SCORE_SAME_PROPERTY) / F.size("first")
    return statistics | {"avg_similarity_score": similarity}


def _per_key(units: DataFrame, comps: DataFrame, run_ts: datetime, top_k: int, figures: dict[str, Column],
             of_mart: Callable[[DataFrame], DataFrame]) -> DataFrame:
    single, several, _ = _comp_sets(units, comps, top_k, ["property", "unit_id"])
    rows = single.filter("first is not null").select("property", "unit_id", *[value.alias(name) for name, value in figures.items()])
    return rows.unionByName(of_mart(_ranked_together(several, run_ts, top_k)))


def unit_comp_summary(units: DataFrame, comps: DataFrame, run_ts: datetime, top_k: int = TOP_K) -> DataFrame:
    """``comp_summary`` of the mart, without making the mart's rows."""
    return _per_key(units, comps, run_ts, top_k, _summary(), comp_summary)


def unit_comp_rates(units: DataFrame, comps: DataFrame, run_ts: datetime, top_k: int = TOP_K) -> DataFrame:
    """``comp_rates`` of the mart, without making the mart's rows."""
    total = F.aggregate("first", F.lit(0.0), lambda so_far, c: so_far + c["comp_price"] / c["comp_sqft"])
    return _per_key(units, comps, run_ts, top_k, {"avg_comp_rate": total / F.size("first")}, comp_rates)


def with_comp_summary(units: DataFrame, comps: DataFrame, run_ts: datetime, columns: list[str],
                      wanted: Column | None = None, top_k: int = TOP_K) -> DataFrame:
    """``columns`` of the ``wanted`` unit lines with the ``comp_summary`` of their unit key, null without comparables.

    Lines get the figures where their comparables are found, so they aren't joined with a summary of all keys.
    """
    columns = list(dict.fromkeys(["property", "unit_id", *columns]))
    single, several, repeated = _comp_sets(units, comps, top_k, columns, wanted)
    found = F.col("first").isNotNull()
    rows = single.select(*columns, *[F.when(found, value).alias(name) for name, value in _summary().items()])
    others = (units if wanted is None else units.filter(wanted)).withColumn("key", F.xxhash64("property", "unit_id")).join(
        repeated, "key", "left_semi").select(*columns)
    return rows.unionByName(others.join(comp_summary(_ranked_together(several, run_ts, top_k)), ["property", "unit_id"], "left"))


def all_band_pairs(units: DataFrame, comps: DataFrame) -> DataFrame:
    """Every unit line paired with every listing in its band (quadratic; for checks only)."""
    unit_side = units.select(
        "unit_id", F.col("property").alias("our_property"), "bed", "bath",
        F.col("sqft").alias("our_sqft"), "advertised_rent", "market_rent", "status",
        "needs_pricing",
    )
    listing = comps.select(
        "comp_id", F.col("property").alias("comp_property"), F.col("bed").alias("c_bed"),
        F.col("bath").cast("double").alias("c_bath"), F.col("sqft").alias("comp_sqft"),
        "comp_price", "is_available",
    )
    return unit_side.join(
        listing,
        (F.col("bed") == F.col("c_bed"))
        & (F.col("bath") == F.col("c_bath"))
        & (sqft_delta(F.col("our_sqft"), F.col("comp_sqft")) <= AREA_BAND),
    ).drop("c_bed", "c_bath")


def comp_summary(mart: DataFrame) -> DataFrame:
    """Per unit key of the mart: count, mean, median, min and max price, mean similarity."""
    price = F.col("comp_price")
    return mart.groupBy(F.col("our_property").alias("property"), "unit_id").agg(
        F.count(F.lit(1)).alias("total_comps"),
        F.avg(price).alias("avg_comp_price"),
        F.percentile(price, 0.5).alias("median_comp_price"),
        F.min(price).alias("min_comp_price"),
        F.max(price).alias("max_comp_price"),
        F.avg("similarity_score").alias("avg_similarity_score"),
    )


def comp_rates(mart: DataFrame) -> DataFrame:
    """Per unit key of the mart: mean price per square foot."""
    return mart.groupBy(F.col("our_property").alias("property"), "unit_id").agg(
        F.avg(F.col("comp_price") / F.col("comp_sqft")).alias("avg_comp_rate"))
