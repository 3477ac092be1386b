"""Staging: raw rent-roll and listing lines to typed unit and comparable rows.

Each raw line gets a reject reason (null when it passes). Staging keeps the lines with no
reason and the quarantine keeps the others, so the two always partition the source:
nothing is silently lost, and the same expression decides both sides.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import columns as C

UNIT_COLUMNS = [
    "unit_id", "property", "bed", "bath", "sqft", "advertised_rent", "market_rent", "status",
    "move_out_date", "lease_end_date", "needs_pricing", "rent_per_sqft", "days_to_lease_end",
]
# Rent per foot follows from rent and area, the days from the end of the lease.
FOLLOWING_COLUMNS = ["rent_per_sqft", "days_to_lease_end"]
COMP_COLUMNS = [
    "comp_id", "property", "bed", "bath", "sqft", "comp_price", "availability",
    "comp_price_per_sqft", "is_available",
]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = F.when(checks[0][0], F.lit(checks[0][1]))
    for failed, reason in checks[1:]:
        expr = expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def rent_roll_reject_reason() -> Column:
    """First failed completeness check of a rent-roll line, or null."""
    return _first_failure(
        [
            (F.col("Unit").isNull(), "missing_unit"),
            (F.col("Property").isNull(), "missing_property"),
            (F.col("Bedroom").isNull(), "missing_bedroom"),
            (F.col("Bathrooms").isNull(), "missing_bathrooms"),
            (F.col("Sqft").isNull(), "missing_sqft"),
            (F.col("Sqft") <= 0, "nonpositive_sqft"),
        ]
    )


def competition_reject_reason() -> Column:
    """First failed check of a listing line, or null."""
    return _first_failure(
        [
            (F.col("Property").isNull(), "missing_property"),
            (F.col("Unit").isNull(), "missing_unit"),
            (C.bed_count_from_text(F.col("Bed")).isNull(), "unreadable_bed"),
            (F.col("Bath").isNull(), "missing_bath"),
            (F.col("Sq_Ft").isNull(), "missing_sq_ft"),
            (F.col("Sq_Ft") <= 0, "nonpositive_sq_ft"),
            (F.col("Base_Price").isNull(), "missing_price"),
            (F.col("Base_Price") <= 0, "nonpositive_price"),
        ]
    )


def _passes_rent_roll() -> Column:
    # Written as a plain conjunction so the parquet scan receives it as pushed filters.
    return (
        F.col("Unit").isNotNull()
        & F.col("Property").isNotNull()
        & F.col("Bedroom").isNotNull()
        & F.col("Bathrooms").isNotNull()
        & F.col("Sqft").isNotNull()
        & (F.col("Sqft") > 0)
    )


def _passes_competition() -> Column:
    return (
        F.col("Property").isNotNull()
        & F.col("Unit").isNotNull()
        & F.col("Bath").isNotNull()
        & F.col("Sq_Ft").isNotNull()
        & (F.col("Sq_Ft") > 0)
        & F.col("Base_Price").isNotNull()
        & (F.col("Base_Price") > 0)
        & C.bed_count_from_text(F.col("Bed")).isNotNull()
    )


def stage_units(rent_roll: DataFrame, as_of: date, status_mode: str = "normalised") -> DataFrame:
    """Complete rent-roll lines as unit rows; repeated lines stay repeated.

    ``status_mode='normalised'`` maps Status to OCCUPIED / NOTICE / VACANT; ``'raw'`` keeps
    the stored text and decides pricing need from the literal states VACANT and OCCUPIED.
    """
    if status_mode not in ("normalised", "raw"):
        raise ValueError(f"unknown status mode {status_mode!r}")
    raw_status = F.col("Status")
    days = F.datediff(F.col("Lease_To"), F.lit(as_of))
    if status_mode == "normalised":
        status, needs = C.status_from_raw(raw_status), C.needs_pricing_from_raw(raw_status, days)
    else:
        status, needs = raw_status, C.needs_pricing_literal(raw_status, days)
    return rent_roll.filter(_passes_rent_roll()).select(
        F.col("Unit").alias("unit_id"),
        F.col("Property").alias("property"),
        F.col("Bedroom").alias("bed"),
        F.col("Bathrooms").alias("bath"),
        F.col("Sqft").alias("sqft"),
        F.col("Advertised_Rent").alias("advertised_rent"),
        F.col("Market_Rent").alias("market_rent"),
        status.alias("status"),
        F.date_format("Move_out", "yyyy-MM-dd").alias("move_out_date"),
        F.date_format("Lease_To", "yyyy-MM-dd").alias("lease_end_date"),
        needs.alias("needs_pricing"),
        (F.col("Advertised_Rent") / F.col("Sqft")).alias("rent_per_sqft"),
        days.alias("days_to_lease_end"),
    )


def stage_comps(competition: DataFrame) -> DataFrame:
    """Usable listing lines as comparable rows; repeats and re-captures all stay."""
    return competition.filter(_passes_competition()).select(
        F.concat(F.col("Property"), F.lit("_"), F.col("Unit")).alias("comp_id"),
        F.col("Property").alias("property"),
        C.bed_count_from_text(F.col("Bed")).alias("bed"),
        F.round(F.col("Bath"), 0).cast("bigint").alias("bath"),
        F.col("Sq_Ft").alias("sqft"),
        F.col("Base_Price").alias("comp_price"),
        F.col("Availability").alias("availability"),
        (F.col("Base_Price") / F.col("Sq_Ft")).alias("comp_price_per_sqft"),
        C.is_available(F.col("Availability")).alias("is_available"),
    )


def rent_roll_rejects(rent_roll: DataFrame) -> DataFrame:
    """Rent-roll lines that unit staging drops, raw columns unchanged, with the first reason."""
    return (
        rent_roll.withColumn("reason", rent_roll_reject_reason())
        .filter(F.col("reason").isNotNull())
    )


def competition_rejects(competition: DataFrame) -> DataFrame:
    """Listing lines that comparable staging drops, raw columns unchanged, with the first reason."""
    return (
        competition.withColumn("reason", competition_reject_reason())
        .filter(F.col("reason").isNotNull())
    )


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys (property, unit_id) held by several staged lines: lines, distinct versions.

    Exact repeats collapse in the first aggregation (nulls compare equal in grouping), so
    ``versions`` counts the distinct rows of a key. Lines are moved once, to their key, and
    without the columns that follow from others.
    """
    columns = [c for c in UNIT_COLUMNS if c not in FOLLOWING_COLUMNS]
    versions = units.select(*columns).repartition("property", "unit_id").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("property", "unit_id")
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("lines") >= 2)
        .select(
            "property", "unit_id", "lines", "versions",
            (F.col("versions") > 1).alias("conflicting"),
        )
    )
