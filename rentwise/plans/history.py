"""What the capture history of competitor listings tells: prices over time, days to lease,
demand elasticity and a rent index; and which scraped listings are our own homes.

A listing is captured about once a week until some time after it is leased. Lines can be
repeated, late and partly empty, so every figure is taken from sets of captures, never from
the order or number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions import columns as C
from rentwise.operators.bands import band_bins, log_bin
from rentwise.params import job_dir
from rentwise.plans.context import Inputs
from rentwise.sources import publish, tables

AREA_BAND = 0.15
# Largest price step taken for a real change, in percent.
MAX_CHANGE_PCT = 25.0
HORIZON_DAYS = 30
WITHDRAWN_AFTER_DAYS = 14
# Prices within 5 % of the market count as at market.
MARKET_MARGIN = 0.05


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_source(spark, data_dir, "listing_captures")


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000


def listing_facts(captures: DataFrame) -> DataFrame:
    """Per listing: bed count, unit type, first and last capture, and when it was first leased."""
    leased = F.lower(F.trim("Availability")) == "leased"
    return captures.groupBy("listing_id").agg(
        F.max(C.bed_count_from_text(F.col("Bed"))).alias("bed"),
        F.max("Bath").alias("bath"),
        F.max("Sq_Ft").alias("area"),
        F.min("Scraped_At").alias("start"),
        F.max("Scraped_At").alias("last"),
        F.min(F.when(leased, F.col("Scraped_At"))).alias("leased_at"),
    ).withColumn("unit_type", C.unit_type(F.col("bed")))


def asking_prices(captures: DataFrame) -> DataFrame:
    """The asking price of each listing at each capture time that shows one."""
    return captures.filter("Base_Price > 0").groupBy("listing_id", "Scraped_At").agg(
        F.max("Base_Price").alias("price"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct asking price of each listing, when it was shown, and the step to it."""
    captures = _captures(spark, data_dir)
    shown = captures.filter("Base_Price > 0").groupBy("listing_id", F.col("Base_Price").alias("price")).agg(
        F.min("Scraped_At").alias("first_seen"),
        F.max("Scraped_At").alias("last_seen"),
        F.count_distinct("Scraped_At").alias("captures"),
    )
    # The latest capture that names a property; of several names then, the first.
    named = captures.filter("Property is not null").groupBy("listing_id", "Scraped_At").agg(
        F.min("Property").alias("property"))
    names = named.groupBy("listing_id").agg(F.max_by("property", "Scraped_At").alias("property"))
    previous = F.lag("price").over(Window.partitionBy("listing_id").orderBy("first_seen", "price"))
    return shown.withColumn("previous_price", previous).join(names, "listing_id", "left").select(
        "listing_id", "price", "property", "first_seen", "last_seen", "captures", "previous_price",
        ((F.col("price") - F.col("previous_price")) / F.col("previous_price") * 100).alias("change_pct"),
    )


def fit_elasticity(captures: DataFrame) -> DataFrame:
    """Per unit type, how the chance to lease within 30 days moves with each percent of price change."""
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("Scraped_At"))
    at = F.col("Scraped_At")
    changes = (
        asking_prices(captures).withColumn("before", before).filter("price <> before")
        .withColumn("x", 100 * (F.col("price") - F.col("before")) / F.col("before"))
        .filter(F.abs("x") <= MAX_CHANGE_PCT)
        .join(listing_facts(captures), "listing_id")
        .filter(F.col("leased_at").isNull() | (at < F.col("leased_at")))
    )
    outcome = F.when(_days(at, F.col("leased_at")) <= HORIZON_DAYS, 1.0).when(
        _days(at, F.col("last")) >= HORIZON_DAYS, 0.0)
    return changes.withColumn("y", outcome).filter("y is not null").groupBy("unit_type").agg(
        F.count(F.lit(1)).alias("price_changes"),
        F.avg("y").alias("leased_share"),
        F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("elasticity"),
    )


def elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elasticities and publish them for the pricing jobs; return them as stored."""
    table = job_dir(spark, data_dir, "elasticity")
    publish.publish(fit_elasticity(_captures(spark, data_dir)), table)
    return publish.read_current(spark, table)


def with_fitted_elasticity(spark: SparkSession, data_dir: str, units: DataFrame) -> DataFrame:
    """``units`` with the ``elasticity`` last published for their unit type.

    It is null, which means the default, for types without a fit and where demand did not
    fall with the price.
    """
    fitted = publish.read_current(spark, job_dir(spark, data_dir, "elasticity"))
    if fitted is None:
        raise LookupError(f"no elasticities published for {data_dir}; run elasticity_fit first")
    falling = F.when(F.col("elasticity") < 0, F.col("elasticity")).alias("elasticity")
    # One row per unit type, of which there are a handful.
    return units.join(F.broadcast(fitted.select("unit_type", falling)), "unit_type", "left")


def lease_up_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first capture to lease, by unit type and price position among similar listings."""
    captures = _captures(spark, data_dir)
    first = asking_prices(captures).groupBy("listing_id").agg(F.min_by("price", "Scraped_At").alias("price"))
    kept = listing_facts(captures).join(first, "listing_id").filter(
        "bed is not null and bath is not null and area > 0 and (leased_at is null or leased_at > start)")
    # Floor plans repeat, so market means are taken over distinct areas instead of listings.
    plans = kept.groupBy("bed", "bath", "area").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    others = plans.select(*[F.col(c).alias(f"o_{c}") for c in plans.columns], log_bin(F.col("area")).alias("o_bin"))
    markets = (
        plans.withColumn("bin", F.explode(band_bins(F.col("area"), 1 - AREA_BAND, 1 + AREA_BAND)))
        .join(others, (F.col("bed") == F.col("o_bed")) & (F.col("bath") == F.col("o_bath")) & (F.col("bin") == F.col("o_bin"))
              & (F.abs(F.col("o_area") - F.col("area")) / F.col("area") <= AREA_BAND))
        .groupBy("bed", "bath", "area").agg((F.sum("o_total") / F.sum("o_n")).alias("market"))
    )
    position = (
        F.when(F.col("price") > (1 + MARKET_MARGIN) * F.col("market"), "ABOVE_MARKET")
        .when(F.col("price") < (1 - MARKET_MARGIN) * F.col("market"), "BELOW_MARKET")
        .otherwise("AT_MARKET")
    )
    days = _days(F.col("start"), F.col("leased_at"))
    soon = F.coalesce(days <= HORIZON_DAYS, F.lit(False))
    watched = _days(F.col("start"), F.col("last")) >= HORIZON_DAYS
    return kept.join(markets, ["bed", "bath", "area"]).groupBy("unit_type", position.alias("price_position")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("leased_at").alias("leased"),
        F.avg(days).alias("mean_days"),
        F.percentile(days, 0.5).alias("median_days"),
        F.try_divide(F.count_if(soon), F.count_if(soon | watched)).alias("leased_30_share"),
    )


def market_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rent index per unit type from listings that show a rent in successive weeks."""
    captures = _captures(spark, data_dir)
    rents = asking_prices(captures).groupBy("listing_id", C.utc_week("Scraped_At").alias("week_start")).agg(
        F.max_by("price", "Scraped_At").alias("rent"))
    by_listing = Window.partitionBy("listing_id").orderBy("week_start")
    last_week = F.lag("week_start").over(by_listing) == F.date_sub("week_start", 7)
    stepped = rents.withColumn("earlier", F.when(last_week, F.lag("rent").over(by_listing)))
    step = F.when(F.abs(F.col("rent") - F.col("earlier")) <= MAX_CHANGE_PCT / 100 * F.col("earlier"),
                  F.log(F.col("rent") / F.col("earlier")))
    weekly = stepped.join(listing_facts(captures).select("listing_id", "unit_type"), "listing_id").groupBy(
        "unit_type", "week_start").agg(F.count(F.lit(1)).alias("listings"), F.count(step).alias("matched"), F.avg(step).alias("step"))
    # A few weeks per unit type from here on.
    calendar = weekly.groupBy("unit_type").agg(F.explode(F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("interval 7 days"))).alias("week_start"))
    so_far = Window.partitionBy("unit_type").orderBy("week_start")
    return calendar.join(weekly, ["unit_type", "week_start"], "left").select(
        "unit_type", "week_start",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.exp("step").alias("ratio"),
        (100 * F.exp(F.coalesce(F.sum("step").over(so_far), F.lit(0.0)))).alias("rent_index"),
    )


def market_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on offer, new, leased and withdrawn per unit type and week, and the share leased.

    A listing that isn't captured any more for two weeks counts as withdrawn at its last
    capture; one that was leased at its first capture never was on offer.
    """
    captures = _captures(spark, data_dir)
    span = captures.agg(F.min("Scraped_At").alias("data_start"), F.max("Scraped_At").alias("data_end"))
    gone = F.col("leased_at").isNull() & (_days(F.col("last"), F.col("data_end")) >= WITHDRAWN_AFTER_DAYS)
    end = F.when(gone, F.col("last")).otherwise(F.coalesce("leased_at", "data_end"))
    kept = listing_facts(captures).filter("leased_at is null or leased_at > start").join(F.broadcast(span))  # one row
    # Listings of the same weeks and the same end are alike; from here on the rows are few.
    lives = kept.groupBy("unit_type", C.utc_week("start").alias("first"), C.utc_week(end).alias("final"),
                         F.col("leased_at").isNotNull().alias("was_leased"), gone.alias("was_withdrawn")).agg(F.count(F.lit(1)).alias("n"))
    seven_days = F.expr("interval 7 days")
    weeks = lives.withColumn("week_start", F.explode(F.sequence("first", "final", seven_days)))
    ends_here = F.col("week_start") == F.col("final")
    counts = weeks.groupBy("unit_type", "week_start").agg(
        F.sum("n").alias("offered"),
        F.sum(F.when(F.col("week_start") == F.col("first"), F.col("n"))).alias("started"),
        F.sum(F.when(ends_here & F.col("was_leased"), F.col("n"))).alias("leased"),
        F.sum(F.when(ends_here & F.col("was_withdrawn"), F.col("n"))).alias("withdrawn"),
    )
    every_week = span.select(F.explode(F.sequence(C.utc_week("data_start"), C.utc_week("data_end"), seven_days)).alias("week_start"))
    calendar = lives.select("unit_type").distinct().join(F.broadcast(every_week))  # unit types by weeks
    return calendar.join(counts, ["unit_type", "week_start"], "left").fillna(0, ["offered", "started", "leased", "withdrawn"]).select(
        "unit_type", "week_start", "offered", "started", "leased", "withdrawn",
        F.try_divide("leased", "offered").alias("absorption"))


def own_listing_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Our own homes among the scraped listings: their advertised price against the rent roll."""
    inputs = Inputs(spark, data_dir, as_of)
    listed = inputs.competition.filter("Base_Price > 0").groupBy(
        C.plain("Property").alias("property"), C.plain("Unit").alias("unit_id")
    ).agg(F.count(F.lit(1)).alias("captures"), F.max(F.struct("Scraped_At", "Base_Price")).alias("latest"))
    ours = inputs.units.groupBy(C.plain("property").alias("property"), C.plain("unit_id").alias("unit_id")).agg(
        F.array_sort(F.collect_set("advertised_rent")).alias("asking_rents"),
        F.bool_and(F.coalesce(F.col("status") == "OCCUPIED", F.lit(False))).alias("occupied"),
    )
    return listed.join(ours, ["property", "unit_id"]).select(
        "property", "unit_id", "captures",
        F.col("latest.Scraped_At").alias("last_listed_at"),
        F.col("latest.Base_Price").alias("listed_price"),
        "asking_rents",
        F.array_contains("asking_rents", F.col("latest.Base_Price")).alias("price_agrees"),
        "occupied",
    )
