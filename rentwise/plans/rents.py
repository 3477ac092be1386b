"""What rent each home achieves, learned from signed leases.

Rents grow in proportion to area, so the model is a table of log rents per square foot: one
for all leases, one per property and one per bed count of a property. Each is a median, which
mistyped areas and rents don't move, drawn towards the one above it the fewer leases it has.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import columns as C
from rentwise.params import job_dir
from rentwise.plans.context import Inputs
from rentwise.sources import publish, tables
from rentwise.sources.shared import looked_up, stored

#: Leases of the last month test the model instead of teaching it.
TEST_DAYS = 31
#: Leases that the figure above counts as much as.
PRIOR_LEASES = 4


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def leased_homes(units: DataFrame, leases: DataFrame) -> DataFrame:
    """Every lease with a rent, beside each version of its home on the rent roll and the ``lines`` that show it.

    Only lines of leased homes are moved and counted.
    """
    signed = leases.filter("Signed_Rent > 0").select(
        C.plain("Property").alias("property"), C.plain("Unit").alias("unit_id"), "Signed_On", "Signed_Rent")
    key = F.xxhash64("property", "unit_id").alias("key")
    lines = units.select(C.plain("property").alias("property"), C.plain("unit_id").alias("unit_id"), "bed", "sqft")
    homes = lines.withColumn("key", key).join(looked_up(signed.select(key).distinct()), "key", "left_semi").groupBy(
        "property", "unit_id", "bed", "sqft").agg(F.count(F.lit(1)).alias("lines"))
    return signed.join(homes, ["property", "unit_id"])


def learn_rates(homes: DataFrame) -> DataFrame:
    """Log rent per square foot by ``property`` and ``bed``, by property (null bed), and overall (both null)."""
    rate = F.log(F.col("Signed_Rent") / F.col("sqft"))
    found = homes.select("property", "bed", rate.alias("rate")).rollup("property", "bed").agg(
        F.grouping_id().alias("level"), F.count("rate").alias("n"), _median(F.col("rate")).alias("rate")).filter("n > 0")

    def drawn(above: str) -> Column:
        return (F.col("n") * F.col("rate") + PRIOR_LEASES * F.col(above)) / (F.col("n") + PRIOR_LEASES)

    overall = found.filter("level = 3").select(F.col("rate").alias("all_rate"))
    by_property = found.filter("level = 1").join(F.broadcast(overall)).select(  # one row
        "property", drawn("all_rate").alias("property_rate"))
    by_bed = found.filter("level = 0").join(by_property, "property").select("property", "bed", drawn("property_rate").alias("rate"))
    nothing = F.lit(None)
    return by_bed.unionByName(
        by_property.select("property", nothing.cast("long").alias("bed"), F.col("property_rate").alias("rate"))
    ).unionByName(overall.select(
        nothing.cast("string").alias("property"), nothing.cast("long").alias("bed"), F.col("all_rate").alias("rate")))


def with_achievable_rent(units: DataFrame, rates: DataFrame) -> DataFrame:
    """``units`` with ``achievable_rent`` by the closest of the ``rates`` that there is for a home."""
    name = C.plain("property")
    by_bed = rates.filter("bed is not null").select(F.col("property").alias("p1"), F.col("bed").alias("b1"), F.col("rate").alias("r1"))
    by_property = rates.filter("bed is null and property is not null").select(F.col("property").alias("p2"), F.col("rate").alias("r2"))
    overall = rates.filter("property is null").select(F.col("rate").alias("r3"))
    rate = F.coalesce("r1", "r2", "r3")
    return (
        units.join(by_bed, (name == F.col("p1")) & (F.col("bed") == F.col("b1")), "left")
        .join(by_property, name == F.col("p2"), "left")
        .join(F.broadcast(overall))  # one row
        .withColumn("achievable_rent", F.col("sqft") * F.exp(rate))
        .drop("p1", "b1", "r1", "p2", "r2", "r3")
    )


def rent_errors(homes: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: ``pairs`` of a lease and a rent-roll line of its home, and the median and mean relative error."""
    error = F.abs(F.col("achievable_rent") - F.col("Signed_Rent")) / F.col("Signed_Rent")
    return with_achievable_rent(homes, rates).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("pairs"),
        F.percentile_approx(error, 0.5, 10_000).alias("median_error"),
        (F.sum(error * F.col("lines")) / F.sum("lines")).alias("mean_error"))


def achievable_rent(spark: SparkSession, data_dir: str, train_until: date | str | None = None, as_of=None) -> DataFrame:
    """The monthly rent that each home on the rent roll would achieve in a new lease, and how far the asking rent is off.

    The model learns from leases signed up to ``train_until``, by default a month before the
    reference day. It is published as ``rates`` and used again until the sources change; its
    errors on the later leases are published as ``errors``. Fails if there is no lease to
    learn from.
    """
    inputs = Inputs(spark, data_dir, as_of)
    until = str(train_until or inputs.as_of - timedelta(days=TEST_DAYS))
    base = job_dir(spark, data_dir, "achievable_rent", None, until)
    state = tables.source_state(spark, data_dir, ["rent_roll", "signed_leases"])
    known = publish.current_commit(spark, f"{base}/errors")
    if known is None or known["note"] != state:
        homes = stored(leased_homes(inputs.units, tables.read_source(spark, data_dir, "signed_leases")))
        publish.publish(learn_rates(homes.filter(F.col("Signed_On") <= F.lit(until).cast("date"))), f"{base}/rates", state)
        rates = publish.read_current(spark, f"{base}/rates")
        if rates.isEmpty():
            raise ValueError(f"no lease of a home on the rent roll was signed up to {until}")
        publish.publish(rent_errors(homes.filter(F.col("Signed_On") > F.lit(until).cast("date")), rates), f"{base}/errors", state)
    return with_achievable_rent(inputs.units, publish.read_current(spark, f"{base}/rates")).select(
        "property", "unit_id", "bed", "bath", "sqft", "advertised_rent", "achievable_rent",
        ((F.col("advertised_rent") - F.col("achievable_rent")) / F.col("achievable_rent") * 100).alias("gap_pct"))
