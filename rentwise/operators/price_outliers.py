"""Listings priced far from like homes: same bed and bath count, and an area within a band.

The median price of like homes is exact, yet no listing is compared with others one by one.
Listings are counted per bed count, bath count, area and price step; a window over the areas
adds the counts up and tells in which price step the median lies. That rules out nearly
every listing. Only for the areas of the remaining ones are the prices in that step looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.bands import band_join
from rentwise.sources.shared import stored

AREA_BAND = 0.15
#: Areas exactly at the edge of the band belong to it, whatever the rounding.
_EDGE = 1e-9
#: Price steps of ten percent from 100 upwards. The first and the last hold all beyond them.
_STEPS, _WIDTH, _FROM = 64, 0.1, 100.0
_HOME = ["bed", "bath", "sqft"]


def _step(price: Column) -> Column:
    return F.least(F.greatest(F.floor(F.log(price / _FROM) / _WIDTH), F.lit(0)), F.lit(_STEPS - 1)).cast("int")


def _lower_end(step: Column) -> Column:
    return F.when(step > 0, _FROM * F.exp(_WIDTH * step) * (1 - _EDGE)).otherwise(0.0)


def _upper_end(step: Column) -> Column:
    return F.when(step < _STEPS - 1, _FROM * F.exp(_WIDTH * (step + 1)) * (1 + _EDGE)).otherwise(float("inf"))


def _median_steps(levels: DataFrame) -> DataFrame:
    """Per kind of home: ``like_homes``, the price steps of the middle two, and how many lie ``below`` the first."""
    counts = levels.groupBy(*_HOME).agg(*[
        F.sum(F.when(F.col("step") <= i, F.col("n")).otherwise(0)).alias(f"upto_{i}") for i in range(_STEPS)])
    # Both sums only grow along the areas, so that no listing is added twice. The band lies between them.
    larger = f"{math.log(1 + AREA_BAND + _EDGE)!r}D following"
    smaller = f"{-math.log(1 - AREA_BAND - _EDGE)!r}D preceding"

    def up_to(i: int, edge: str) -> Column:
        return F.expr(f"coalesce(sum(upto_{i}) over (partition by bed, bath order by ln(sqft) "
                      f"range between unbounded preceding and {edge}), 0)")

    near = counts.select(*_HOME, F.array(*[up_to(i, larger) - up_to(i, smaller) for i in range(_STEPS)]).alias("upto"))
    homes = F.element_at("upto", -1)

    def step_of(rank: Column) -> Column:
        return F.size(F.filter("upto", lambda n: n < rank))

    ranked = near.select(*_HOME, "upto", homes.alias("like_homes"), F.floor((homes + 1) / 2).alias("rank_1"),
                         (F.floor(homes / 2) + 1).alias("rank_2"))
    placed = ranked.withColumn("step_1", step_of(F.col("rank_1"))).withColumn("step_2", step_of(F.col("rank_2")))
    return placed.withColumn("below", F.coalesce(F.get("upto", F.col("step_1") - 1), F.lit(0))).drop("upto")


def _typical_prices(kinds: DataFrame, levels: DataFrame) -> DataFrame:
    """``typical_price``: the median over like homes of each of the ``kinds``, from the prices in its steps."""
    own = kinds.select(
        *[F.col(c).alias(f"own_{c}") for c in _HOME], "like_homes", "rank_1", "rank_2", "below",
        F.explode(F.array_distinct(F.array("step_1", "step_2"))).alias("own_step"))
    near = band_join(own, "own_sqft", levels, "sqft", 1 - AREA_BAND - _EDGE, 1 + AREA_BAND + _EDGE,
                     [("own_bed", "bed"), ("own_bath", "bath"), ("own_step", "step")])
    kind = [f"own_{c}" for c in _HOME]
    prices = near.groupBy(*kind, "like_homes", "rank_1", "rank_2", "below", "comp_price").agg(F.sum("n").alias("n"))
    rank = F.col("below") + F.sum("n").over(Window.partitionBy(*kind).orderBy("comp_price"))
    middle = [F.min(F.when(F.col("rank") >= F.col(r), F.col("comp_price"))) for r in ("rank_1", "rank_2")]
    return prices.withColumn("rank", rank).groupBy(*kind, "like_homes").agg(
        ((middle[0] + middle[1]) / 2).alias("typical_price"))


def price_outliers(comps: DataFrame, limit: float) -> DataFrame:
    """Staged listings whose price is over ``limit`` times, or under a ``limit``-th of, that of like homes.

    Repeated listings count and are returned each. A listing without a bed or bath count has no like homes.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    levels = stored(comps.filter("comp_price > 0 and sqft > 0").groupBy(*_HOME, "comp_price").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("step", _step(F.col("comp_price"))))
    suspicious = (F.col("comp_price") > limit * _lower_end(F.col("step_1"))) | (
        F.col("comp_price") < _upper_end(F.col("step_2")) / limit)
    kinds = _median_steps(levels.filter("bed is not null and bath is not null")).filter("like_homes > 1")
    suspects = levels.select(*_HOME, "comp_price").join(kinds, _HOME).filter(suspicious).drop("comp_price").distinct()
    typical = _typical_prices(suspects, levels)
    far = (F.col("comp_price") > limit * F.col("typical_price")) | (F.col("comp_price") < F.col("typical_price") / limit)
    same = [F.col(c) == F.col(f"own_{c}") for c in _HOME]
    return comps.join(typical, same).filter(far).select(
        "comp_id", *_HOME, "comp_price", "like_homes", "typical_price", (F.col("comp_price") / F.col("typical_price")).alias("ratio"))
