"""Column expressions for the business rules of units and listings.

Every function here takes and returns ``Column`` objects built from ``pyspark.sql.functions``,
so all rules run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised unit states.
OCCUPIED, NOTICE, VACANT = "OCCUPIED", "NOTICE", "VACANT"
# Pricing urgency classes, most urgent first.
URGENCY_ORDER = ("IMMEDIATE", "HIGH", "MEDIUM")
# Rent bands of the property rent distribution, with their upper bounds.
RENT_BANDS = (
    (1000, "Under $1,000"),
    (1500, "$1,000 - $1,499"),
    (2000, "$1,500 - $1,999"),
    (2500, "$2,000 - $2,499"),
    (3000, "$2,500 - $2,999"),
)
TOP_RENT_BAND = "$3,000+"
# Exact bedroom texts shown on listings, with the unit type and bed count they stand for.
LISTING_BED_TEXTS = (
    ("Studio", "STUDIO", 0),
    ("1 Bed", "1BR", 1),
    ("2 Beds", "2BR", 2),
    ("3 Beds", "3BR", 3),
    ("4 Beds", "4BR+", 4),
)
# Unit type and bed count given to any other listing text.
OTHER_LISTING_TYPE = ("OTHER", 1)
# Listing text used for a unit type or bed count outside the map.
FALLBACK_BED_TEXT = "1 Bed"


def status_from_raw(raw: Column) -> Column:
    """'Current' is occupied, 'Notice-...' on notice, anything else (null included) vacant."""
    return (
        F.when(raw == "Current", F.lit(OCCUPIED))
        .when(raw.startswith("Notice-"), F.lit(NOTICE))
        .otherwise(F.lit(VACANT))
    )


def needs_pricing_from_raw(raw: Column, days_to_lease_end: Column) -> Column:
    """Vacant lines, and current leases ending within 60 days (ended ones included)."""
    return (
        F.when(raw.startswith("Vacant-"), F.lit(True))
        .when((raw == "Current") & (days_to_lease_end <= 60), F.lit(True))
        .otherwise(F.lit(False))
    )


def needs_pricing_literal(raw: Column, days_to_lease_end: Column) -> Column:
    """Older rule on the literal states VACANT and OCCUPIED."""
    return (
        F.when(raw == "VACANT", F.lit(True))
        .when((raw == "OCCUPIED") & (days_to_lease_end <= 60), F.lit(True))
        .otherwise(F.lit(False))
    )


def pricing_urgency(status: Column, days_to_lease_end: Column) -> Column:
    return (
        F.when(status == VACANT, F.lit("IMMEDIATE"))
        .when(days_to_lease_end <= 30, F.lit("HIGH"))
        .when(days_to_lease_end <= 60, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def urgency_rank(urgency: Column) -> Column:
    """0 for IMMEDIATE, 1 HIGH, 2 MEDIUM, 3 for anything else."""
    expr = F.when(urgency == URGENCY_ORDER[0], F.lit(0))
    for rank, name in enumerate(URGENCY_ORDER[1:], start=1):
        expr = expr.when(urgency == name, F.lit(rank))
    return expr.otherwise(F.lit(3))


def unit_type(bed: Column) -> Column:
    return (
        F.when(bed == 0, F.lit("STUDIO"))
        .when(bed == 1, F.lit("1BR"))
        .when(bed == 2, F.lit("2BR"))
        .when(bed == 3, F.lit("3BR"))
        .when(bed >= 4, F.lit("4BR+"))
        .otherwise(F.lit("UNKNOWN"))
    )


def size_category(sqft: Column) -> Column:
    return (
        F.when(sqft < 500, F.lit("MICRO"))
        .when(sqft < 750, F.lit("SMALL"))
        .when(sqft < 1000, F.lit("MEDIUM"))
        .when(sqft < 1500, F.lit("LARGE"))
        .otherwise(F.lit("XLARGE"))
    )


def rent_intensity(rent_per_sqft: Column) -> Column:
    return (
        F.when(rent_per_sqft.isNull(), F.lit(None).cast("string"))
        .when(rent_per_sqft < 1.5, F.lit("LOW"))
        .when(rent_per_sqft < 2.5, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def bed_count_from_text(bed_text: Column) -> Column:
    """Bedrooms read from listing text: 'studio' is 0, '2', '2 bed', '2 Beds' are 2; else null.

    Blanks around the text are trimmed and case is ignored.
    """
    text = F.lower(F.trim(bed_text))
    digits = F.regexp_extract(text, r"^([0-9]+)( beds?)?\z", 1)
    return (
        F.when(text == "studio", F.lit(0).cast("bigint"))
        .when(digits != "", digits.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def listing_unit_type(bed_text: Column) -> tuple[Column, Column]:
    """(unit_type, bed) of a listing by exact bedroom text; anything else is OTHER with 1 bed."""
    kind = F.when(F.lit(False), F.lit(None).cast("string"))
    beds = F.when(F.lit(False), F.lit(None).cast("bigint"))
    for text, type_name, count in LISTING_BED_TEXTS:
        kind = kind.when(bed_text == text, F.lit(type_name))
        beds = beds.when(bed_text == text, F.lit(count).cast("bigint"))
    return (
        kind.otherwise(F.lit(OTHER_LISTING_TYPE[0])),
        beds.otherwise(F.lit(OTHER_LISTING_TYPE[1]).cast("bigint")),
    )


def bed_text_for_bed(bed: Column) -> Column:
    """Listing text of a bed count: 0 'Studio' ... 4 or more '4 Beds', otherwise '1 Bed'."""
    expr = F.when(bed >= 4, F.lit(LISTING_BED_TEXTS[-1][0]))
    for text, _, count in LISTING_BED_TEXTS[:-1]:
        expr = expr.when(bed == count, F.lit(text))
    return expr.otherwise(F.lit(FALLBACK_BED_TEXT))


def bed_text_for_unit_type(kind: Column) -> Column:
    """Listing text of a unit type: STUDIO 'Studio' ... 4BR+ '4 Beds', otherwise '1 Bed'."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for text, type_name, _ in LISTING_BED_TEXTS:
        expr = expr.when(kind == type_name, F.lit(text))
    return expr.otherwise(F.lit(FALLBACK_BED_TEXT))


def rent_range(rent: Column) -> tuple[Column, Column]:
    """(label, order 1..6) of the rent band; a null rent falls in the top band."""
    label = F.when(F.lit(False), F.lit(None).cast("string"))
    order = F.when(F.lit(False), F.lit(None).cast("int"))
    for position, (bound, name) in enumerate(RENT_BANDS, start=1):
        label = label.when(rent < bound, F.lit(name))
        order = order.when(rent < bound, F.lit(position))
    return label.otherwise(F.lit(TOP_RENT_BAND)), order.otherwise(F.lit(len(RENT_BANDS) + 1))


def contains_available(availability: Column) -> Column:
    """Case-sensitive test for the word 'Available' in the availability text."""
    return F.coalesce(availability.contains("Available"), F.lit(False))


def is_available(availability: Column) -> Column:
    """Upper-cased text equal to AVAILABLE or VACANT, untrimmed; null is not available."""
    return F.coalesce(F.upper(availability).isin("AVAILABLE", "VACANT"), F.lit(False))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round``; ``bround`` would round half to even)."""
    return F.round(value, places)


def plain(name: Column | str) -> Column:
    """Lower case, without outer blanks, and with single blanks inside."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def utc_day(time: Column | str) -> Column:
    """The day of a point in time at 00:00 UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday that starts the week of a point in time (UTC)."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))
