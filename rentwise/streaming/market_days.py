"""Market rents over any span of days, from one stored summary per capture day.

A summary holds counts and sums and two mergeable sketches, of prices and of competitor
names. Arriving lines are summed up by day and merged into the stored summaries, so a listing
history of any length is read once, and a span is answered from a few rows per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import columns as C
from rentwise.operators import staging
from rentwise.params import job_dir
from rentwise.sources import publish, tables
from rentwise.streaming.jobs import run_stream

#: Size of the price sketches (rank error well below 1 %) and log2 of that of the name sketches (about 1 %).
PRICE_SKETCH = 800
NAME_SKETCH = 14
SPANS = [(date(2026, 7, 1), date(2026, 7, 31)), (date(2026, 8, 1), date(2026, 8, 31)), (date(2026, 7, 1), date(2026, 8, 31))]
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise_days(competition: DataFrame) -> DataFrame:
    """One row per capture day (UTC) and bed count of the usable listing lines."""
    lines = competition.filter(staging.competition_reject_reason().isNull() & F.col("Scraped_At").isNotNull())
    return lines.groupBy(C.utc_day("Scraped_At").alias("day"), C.bed_count_from_text(F.col("Bed")).alias("bed")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("Base_Price").alias("price_sum"),
        F.kll_sketch_agg_double("Base_Price", F.lit(PRICE_SKETCH)).alias("prices"),
        F.hll_sketch_agg("Property", NAME_SKETCH).alias("names"))


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("listings").alias("listings"), F.sum("price_sum").alias("price_sum"),
        F.kll_merge_agg_double("prices", F.lit(PRICE_SKETCH)).alias("prices"), F.hll_union_agg("names").alias("names"))


def run_market_days(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Add the listing lines that have arrived since the last run to the summaries; return their table folder."""
    base = job_dir(spark, data_dir, "market_days", root)
    table_dir = f"{base}/summaries"

    def add(lines: DataFrame, batch_id: int) -> None:
        current = publish.current_commit(spark, table_dir)
        if current is not None and int(current["version"]) > batch_id:
            return  # replay of a batch that was already added
        new = summarise_days(tables.conform(lines, "competition"))
        if current is not None:
            new = merge_summaries(new.unionByName(publish.read_current(spark, table_dir)), "day", "bed")
        publish.publish(new, table_dir, note=f"batch {batch_id}", version=batch_id + 1)

    run_stream(spark, data_dir, "competition", add, f"{base}/checkpoint")
    return table_dir


def span_figures(summaries: DataFrame, spans: list[tuple[date, date]]) -> DataFrame:
    """Listings, rents and competitors per span of days (both ends included) and bed count."""
    wanted = summaries.sparkSession.createDataFrame(spans, "first_day date, last_day date")
    merged = merge_summaries(
        summaries.join(F.broadcast(wanted), F.col("day").between(F.col("first_day"), F.col("last_day"))), "first_day", "last_day", "bed")
    return merged.select(
        "first_day", "last_day", "bed", "listings", (F.col("price_sum") / F.col("listings")).alias("avg_price"),
        *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in _QUANTILES.items()],
        F.hll_sketch_estimate("names").alias("competitor_properties"))


def market_span_summary(spark: SparkSession, data_dir: str, spans: list[tuple[date, date]] | None = None) -> DataFrame:
    """Market rents and breadth for each span of capture days, from the stored summaries of its days."""
    summaries = publish.read_current(spark, run_market_days(spark, data_dir))
    if summaries is None:  # no line has ever arrived
        summaries = summarise_days(tables.read_competition(spark, data_dir))
    return span_figures(summaries, spans or SPANS)
