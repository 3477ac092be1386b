"""Portfolio queries over the unit snapshot: pages, work queue, headline figures, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise import params
from rentwise.functions import columns as C
from rentwise.operators.ordering import top_with_position, with_position
from rentwise.plans.context import PAGES_TABLE, Inputs

PAGE_COLUMNS = [
    "unit_id", "property", "bed", "bath", "sqft", "status", "advertised_rent", "market_rent",
    "rent_per_sqft", "move_out_date", "lease_end_date", "days_to_lease_end", "needs_pricing",
    "rent_premium_pct", "pricing_urgency", "unit_type", "size_category",
    "annual_revenue_potential", "has_complete_data",
]
VACANT_COLUMNS = [
    "unit_id", "property", "bed", "bath", "sqft", "status", "advertised_rent", "market_rent",
    "rent_per_sqft", "pricing_urgency", "unit_type", "size_category",
]
SNAPSHOT_ORDER_COLUMNS = [
    "unit_id", "property", "bed", "bath", "sqft", "advertised_rent", "market_rent", "status",
    "move_out_date", "lease_end_date", "needs_pricing", "rent_per_sqft", "days_to_lease_end",
    "rent_premium_pct", "pricing_urgency", "unit_type", "size_category",
    "annual_revenue_potential", "rent_intensity", "has_complete_data",
]
MAX_PAGE_SIZE = 500


def _asc(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def page_order() -> list[Column]:
    """Needs-pricing first, urgency descending as text, property, unit, then every column."""
    return [
        F.col("needs_pricing").desc(),
        F.col("pricing_urgency").desc(),
        F.col("property").asc_nulls_first(),
        F.col("unit_id").asc_nulls_first(),
        *_asc(PAGE_COLUMNS),
    ]


def work_queue_order() -> list[Column]:
    """Urgency rank (IMMEDIATE, HIGH, MEDIUM, other), property, unit, then every column."""
    return [
        C.urgency_rank(F.col("pricing_urgency")).asc(),
        F.col("property").asc_nulls_first(),
        F.col("unit_id").asc_nulls_first(),
        *_asc(SNAPSHOT_ORDER_COLUMNS),
    ]


def is_priceable() -> Column:
    return F.col("needs_pricing") & F.col("has_complete_data")


def priceable(snapshot: DataFrame) -> DataFrame:
    """Units needing pricing with complete data: the repricing work queue."""
    return snapshot.filter(is_priceable())


def numbered_pages(snapshot: DataFrame) -> DataFrame:
    """All units of the unfiltered list with their position, so that a page is a range of positions."""
    return with_position(snapshot.filter("has_complete_data").select(*PAGE_COLUMNS), page_order())


def units_page(spark: SparkSession, data_dir: str, status=None, property=None,
               needs_pricing_only: bool = False, page: int = 1, page_size: int = 50,
               as_of=None) -> DataFrame:
    """One page of the filtered unit list in application order, with paging totals.

    The unfiltered list is read from its published, numbered form if there is one.
    """
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError("page must be >= 1 and page_size within 1..500")
    inputs = Inputs(spark, data_dir, as_of)
    if status is None and property is None and not needs_pricing_only:
        numbered = inputs.published(PAGES_TABLE)
        if numbered is not None:
            first = (page - 1) * page_size
            wanted = numbered.filter(F.col("position").between(first + 1, first + page_size))
            return _page(wanted, numbered.agg(F.count(F.lit(1))).scalar(), page, page_size)
    candidates = inputs.snapshot.filter(F.col("has_complete_data"))
    if status is not None:
        candidates = candidates.filter(F.col("status") == status)
    if property is not None:
        candidates = candidates.filter(F.col("property") == property)
    if needs_pricing_only:
        candidates = candidates.filter(F.col("needs_pricing"))
    total = candidates.agg(F.count(F.lit(1))).scalar()
    rows = top_with_position(
        candidates.select(*PAGE_COLUMNS), page_order(), page_size, (page - 1) * page_size
    )
    return _page(rows, total, page, page_size)


def _page(rows: DataFrame, total: Column, page: int, page_size: int) -> DataFrame:
    return rows.select(
        "position",
        *PAGE_COLUMNS,
        total.alias("total_count"),
        (F.lit(page * page_size) < total).alias("has_next"),
        F.ceil(total / F.lit(page_size)).cast("bigint").alias("page_count"),
    )


def vacant_units(spark: SparkSession, data_dir: str, limit: int | None = None,
                 as_of=None) -> DataFrame:
    """Units needing pricing, most urgent first, numbered: the repricing work queue."""
    queue = priceable(Inputs(spark, data_dir, as_of).snapshot)
    if limit is None:
        ranked = with_position(queue, work_queue_order())
    else:
        ranked = top_with_position(queue, work_queue_order(), limit)
    return ranked.select("position", *VACANT_COLUMNS)


def unit_types_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Complete units by unit type: count, units needing pricing, mean rent and rent per foot."""
    snap = Inputs(spark, data_dir, as_of).snapshot.filter(F.col("has_complete_data"))

    def zero_if_missing(mean: Column) -> Column:
        return F.when(mean.isNull() | (mean == 0), F.lit(0.0)).otherwise(mean)

    return snap.groupBy("unit_type").agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_if(F.col("needs_pricing")).alias("units_needing_pricing"),
        zero_if_missing(F.avg("advertised_rent")).alias("avg_rent"),
        zero_if_missing(F.avg("rent_per_sqft")).alias("avg_rent_per_sqft"),
    )


def headline_figures(snap: DataFrame) -> DataFrame:
    """One row of unit counts by status, revenue, rents, occupancy and vacancy."""
    status, rent = F.col("status"), F.col("advertised_rent")
    base = snap.agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_if(status == C.VACANT).alias("vacant_units"),
        F.count_if(status == C.OCCUPIED).alias("occupied_units"),
        F.count_if(status == C.NOTICE).alias("notice_units"),
        F.count_if(F.col("needs_pricing")).alias("units_needing_pricing"),
        F.sum("annual_revenue_potential").alias("total_revenue_potential"),
        F.sum(F.when(status == C.OCCUPIED, rent * 12).otherwise(F.lit(0.0))).alias(
            "current_annual_revenue"
        ),
        F.avg("rent_per_sqft").alias("avg_rent_per_sqft"),
        F.avg(F.when(status == C.OCCUPIED, rent)).alias("avg_occupied_rent"),
        F.avg(F.when(status == C.VACANT, rent)).alias("avg_vacant_rent"),
        F.avg(rent).alias("avg_rent"),
    )
    occupancy = F.when(
        F.col("total_units") > 0, F.col("occupied_units") / F.col("total_units") * 100
    ).otherwise(F.lit(0.0))
    return base.select(
        "*",
        occupancy.alias("occupancy_rate"),
        (F.lit(100.0) - occupancy).alias("vacancy_rate"),
        (F.col("total_revenue_potential") - F.col("current_annual_revenue")).alias("revenue_gap"),
    )


def portfolio_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline portfolio figures over all snapshot rows."""
    return headline_figures(Inputs(spark, data_dir, as_of).snapshot).select(
        "total_units", "vacant_units", "occupied_units", "notice_units", "units_needing_pricing",
        "total_revenue_potential", "current_annual_revenue", "avg_rent_per_sqft",
        "avg_occupied_rent", "avg_vacant_rent", "occupancy_rate", "vacancy_rate",
        F.col("revenue_gap").alias("revenue_optimization_potential"),
    )


JSON_FIELDS = [
    "total_units", "vacant_units", "occupied_units", "notice_units", "units_needing_pricing",
    "total_revenue_potential", "current_annual_revenue", "avg_rent_per_sqft",
    "avg_occupied_rent", "avg_vacant_rent",
]


def portfolio_metrics_json(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten headline figures as one JSON document; nulls are written, not dropped."""
    figures = portfolio_metrics(spark, data_dir, as_of)
    return figures.select(
        F.to_json(F.struct(*JSON_FIELDS), {"ignoreNullFields": "false"}).alias("portfolio_json")
    )


def urgency_breakdown(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Units needing pricing counted by pricing urgency."""
    snap = Inputs(spark, data_dir, as_of).snapshot
    return (
        snap.filter(F.col("needs_pricing"))
        .groupBy("pricing_urgency")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )


def property_performance(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """Top ``k`` properties by annual revenue potential, with unit, vacancy and rent figures."""
    snap = Inputs(spark, data_dir, as_of).snapshot
    per_property = snap.groupBy("property").agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_if(F.col("status") == C.VACANT).alias("vacant_units"),
        F.round(F.avg("advertised_rent"), 2).alias("avg_rent"),
        F.round(F.avg("rent_per_sqft"), 2).alias("avg_rent_per_sqft"),
        F.sum("annual_revenue_potential").alias("revenue_potential"),
    )
    order = [F.col("revenue_potential").desc_nulls_last(), F.col("property").asc()]
    return top_with_position(per_property, order, k, name="rank", cast="int").select(
        "rank", "property", "total_units", "vacant_units", "avg_rent", "avg_rent_per_sqft",
        "revenue_potential",
    )


def status_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Units per status with each share of all snapshot rows."""
    counts = (
        Inputs(spark, data_dir, as_of)
        .snapshot.groupBy("status")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )
    # At most one row per status value, so a window over all of them is small.
    total = F.sum("unit_count").over(Window.partitionBy())
    return counts.select("status", "unit_count", (F.col("unit_count") / total * 100).alias("share_pct"))


def top_properties_by_units(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five properties with the most units, with their mean advertised rent."""
    snap = Inputs(spark, data_dir, as_of).snapshot
    per_property = snap.groupBy("property").agg(
        F.count(F.lit(1)).alias("unit_count"), F.avg("advertised_rent").alias("avg_rent")
    )
    order = [F.col("unit_count").desc(), F.col("property").asc()]
    return top_with_position(per_property, order, 5, name="rank", cast="int").select(
        "rank", "property", "unit_count", "avg_rent"
    )


def unit_by_id(spark: SparkSession, data_dir: str, property=None, unit_id=None,
               as_of=None) -> DataFrame:
    """Distinct snapshot rows of one unit key; conflicting versions each appear."""
    snap = Inputs(spark, data_dir, as_of).snapshot
    prop = params.focus_property(spark, property)
    unit = params.focus_unit(spark, unit_id)
    return (
        snap.filter((F.col("property") == prop) & (F.col("unit_id") == unit))
        .select(*SNAPSHOT_ORDER_COLUMNS)
        .distinct()
    )
