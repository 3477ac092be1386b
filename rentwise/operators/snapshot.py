"""Unit feature snapshot: staged units plus derived pricing features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions import columns as C

SNAPSHOT_FEATURES = [
    "rent_premium_pct", "pricing_urgency", "unit_type", "size_category",
    "annual_revenue_potential", "rent_intensity", "has_complete_data", "snapshot_timestamp",
]


def unit_snapshot(units: DataFrame, run_ts: datetime) -> DataFrame:
    """Append premium, urgency, type, size class, revenue potential, intensity, completeness."""
    rent, market = F.col("advertised_rent"), F.col("market_rent")
    return units.select(
        "*",
        F.when(market > 0, (rent - market) / market * 100).alias("rent_premium_pct"),
        C.pricing_urgency(F.col("status"), F.col("days_to_lease_end")).alias("pricing_urgency"),
        C.unit_type(F.col("bed")).alias("unit_type"),
        C.size_category(F.col("sqft")).alias("size_category"),
        (rent * 12).alias("annual_revenue_potential"),
        C.rent_intensity(F.col("rent_per_sqft")).alias("rent_intensity"),
        (rent.isNotNull() & F.col("sqft").isNotNull() & F.col("bed").isNotNull()).alias(
            "has_complete_data"
        ),
        F.lit(run_ts).cast("timestamp").alias("snapshot_timestamp"),
    )
