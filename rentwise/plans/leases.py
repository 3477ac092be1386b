"""What signed leases tell about the homes on the rent roll.

Leases name homes as typed, so property and unit label are compared in plain form: without
regard to case and extra blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import columns as C
from rentwise.operators.ordering import with_position
from rentwise.params import job_dir
from rentwise.plans.context import Inputs
from rentwise.plans.portfolio import VACANT_COLUMNS, priceable, work_queue_order
from rentwise.sources import publish, tables

#: A lease that runs longer than this from today takes a home off the work queue.
LEASED_FOR_DAYS = 60
#: Days looked ahead, week by week.
AHEAD_DAYS = 182
_WEEKS = AHEAD_DAYS // 7 + 1


def _leases(inputs: Inputs) -> DataFrame:
    return tables.read_source(inputs.spark, inputs.data_dir, "signed_leases")


def queue_with_leases(queue: DataFrame, leases: DataFrame, as_of) -> DataFrame:
    """``queue`` with the longest of the leases that keep each home let beyond the next two months, if any."""
    lasting = leases.filter(F.col("Lease_To") > F.date_add(F.lit(as_of), LEASED_FOR_DAYS)).groupBy(
        C.plain("Property").alias("l_property"), C.plain("Unit").alias("l_unit")
    ).agg(F.max(F.struct("Lease_To", "lease_id", "Lease_From", "Signed_Rent")).alias("lease"))
    return queue.join(
        lasting, (C.plain("property") == F.col("l_property")) & (C.plain("unit_id") == F.col("l_unit")), "left"
    ).drop("l_property", "l_unit")


def leased_but_queued(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Homes on the repricing queue that are let already, with the lease that says so.

    The rest of the queue, numbered anew, is published as ``work_queue`` for the pricing jobs.
    """
    inputs = Inputs(spark, data_dir, as_of)
    base = job_dir(spark, data_dir, "work_queue", None, inputs.as_of)
    publish.publish(queue_with_leases(priceable(inputs.snapshot), _leases(inputs), inputs.as_of), f"{base}/checked")
    checked = publish.read_current(spark, f"{base}/checked")
    open_homes = with_position(checked.filter("lease is null").drop("lease"), work_queue_order())
    publish.publish(open_homes.select("position", *VACANT_COLUMNS), f"{base}/work_queue")
    return checked.filter("lease is not null").select(
        "property", "unit_id", "status", "advertised_rent", "lease.lease_id", F.col("lease.Lease_From").alias("lease_from"),
        F.col("lease.Lease_To").alias("lease_to"), F.col("lease.Signed_Rent").alias("signed_rent"))


def _weeks_between(first: Column, last: Column, as_of: Column) -> Column:
    """Bits of the listed days (``as_of``, a week later, ...) from ``first`` to ``last``; none if either is null."""
    low = F.greatest(F.ceil(F.date_diff(first, as_of) / 7), F.lit(0))
    high = F.least(F.floor(F.date_diff(last, as_of) / 7), F.lit(_WEEKS - 1))
    # Bits below ``high + 1`` less those below ``low``.
    bits = (F.pow(F.lit(2), high + 1) - F.pow(F.lit(2), low)).cast("long")
    known = first.isNotNull() & last.isNotNull()
    return F.when(known & (low <= high), bits).otherwise(F.lit(0).cast("long"))


def committed_occupancy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Homes under lease per property and coming week, and how many open up or fill from one week to the next."""
    inputs = Inputs(spark, data_dir, as_of)
    today = F.lit(inputs.as_of)
    let = F.col("status").isin(C.OCCUPIED, C.NOTICE)
    rolled = inputs.units.select(
        C.plain("property").alias("property"), C.plain("unit_id").alias("unit_id"), F.lit(True).alias("is_home"),
        F.when(let, _weeks_between(today, F.to_date("lease_end_date"), today)).otherwise(F.lit(0).cast("long")).alias("weeks"))
    signed = _leases(inputs).select(
        C.plain("Property").alias("property"), C.plain("Unit").alias("unit_id"), F.lit(False).alias("is_home"),
        _weeks_between(F.col("Lease_From"), F.col("Lease_To"), today).alias("weeks"))
    homes = rolled.union(signed).groupBy("property", "unit_id").agg(
        F.bit_or("weeks").alias("weeks"), F.bool_or("is_home").alias("is_home")).filter("is_home")
    # Homes let in the same weeks are alike.
    alike = homes.groupBy("property", "weeks").agg(F.count(F.lit(1)).alias("n"))
    week = F.col("week")
    under = F.getbit("weeks", week) == 1
    before = F.when(week > 0, F.getbit("weeks", F.greatest(week - 1, F.lit(0))) == 1).otherwise(under)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return alike.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(_WEEKS - 1)))).groupBy("property", "week").agg(
        F.sum("n").alias("homes"), total(under).alias("under_lease"), total(before & ~under).alias("opened"),
        total(~before & under).alias("filled"),
    ).select(
        "property", F.date_add(today, week * 7).alias("day"), "homes", "under_lease",
        (F.col("under_lease") / F.col("homes")).alias("leased_share"), "opened", "filled")
