"""Price cuts of competitors as their captures arrive, and how many of our homes each undercuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.bands import log_bin
from rentwise.operators.comparables import AREA_BAND
from rentwise.params import job_dir
from rentwise.plans.context import Inputs
from rentwise.plans.history import asking_prices, listing_facts
from rentwise.sources import publish, schemas, tables
from rentwise.streaming.jobs import materialize, run_stream

#: A price that falls below this share of the one before is taken for an error, not for a cut.
LEAST_SHARE = 0.75
#: Width of the logarithmic rent bins in which cuts look for homes: about 1 %.
_BIN = 0.01
CUT_COLUMNS = ["listing_id", "cut_at", "previous_price", "price", "change_pct", "undercut_units"]


def open_homes(units: DataFrame) -> DataFrame:
    """Homes needing pricing, counted by bedrooms, bathrooms, area and rent."""
    return units.filter("needs_pricing AND advertised_rent > 0").groupBy(
        F.col("bed").alias("u_bed"), F.col("bath").alias("u_bath"), "sqft", "advertised_rent").agg(F.count(F.lit(1)).alias("n"))


def price_cuts(captures: DataFrame, homes: DataFrame) -> DataFrame:
    """Every cut in the asking price of a listing before it was leased, with the homes of like size whose
    rent the price has passed."""
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("Scraped_At"))
    cuts = (
        asking_prices(captures).withColumn("previous_price", before)
        .filter((F.col("price") < F.col("previous_price")) & (F.col("price") >= LEAST_SHARE * F.col("previous_price")))
        .join(listing_facts(captures), "listing_id").filter("leased_at IS NULL OR Scraped_At < leased_at")
        .withColumnRenamed("Scraped_At", "cut_at")
    )
    # The rents between the new price and the old one span a few narrow bins.
    spans = cuts.filter("bed IS NOT NULL AND bath IS NOT NULL AND area > 0").withColumn(
        "bin", F.explode(F.sequence(log_bin(F.col("price"), _BIN), log_bin(F.col("previous_price"), _BIN))))
    passed = spans.join(
        homes.withColumn("u_bin", log_bin(F.col("advertised_rent"), _BIN)),
        (F.col("bed") == F.col("u_bed")) & (F.col("bath") == F.col("u_bath")) & (F.col("bin") == F.col("u_bin"))
        & (F.abs(F.col("sqft") - F.col("area")) / F.col("sqft") <= AREA_BAND)
        & (F.col("price") < F.col("advertised_rent")) & (F.col("advertised_rent") <= F.col("previous_price")),
    ).groupBy("listing_id", "cut_at").agg(F.sum("n").alias("undercut_units"))
    change = 100 * (F.col("price") - F.col("previous_price")) / F.col("previous_price")
    return cuts.join(passed, ["listing_id", "cut_at"], "left").withColumn("change_pct", change).withColumn(
        "undercut_units", F.coalesce("undercut_units", F.lit(0)).cast("bigint")).select(*CUT_COLUMNS)


def run_price_cuts(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> str:
    """Keep the table of price cuts current with the captures that have arrived; return its folder.

    A late capture can change earlier cuts of its listing, so each batch works out all cuts of its
    listings again and replaces theirs. Readers always see one whole version. A batch replayed
    after a stop writes what it wrote before.
    """
    inputs = Inputs(spark, data_dir, as_of)
    base = job_dir(spark, data_dir, "price_cuts", root, inputs.as_of)
    lines_dir, table_dir = f"{base}/captures", f"{base}/cuts"
    homes = materialize(open_homes(inputs.units), f"{base}/homes")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        current = publish.current_commit(spark, table_dir)
        if current is not None and int(current["version"]) > batch_id:
            return  # replay of a batch that was already published
        tables.conform(batch, "listing_captures").write.mode("overwrite").parquet(f"{lines_dir}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{lines_dir}/batch_id={batch_id}").select("listing_id").distinct()
        lines = spark.read.schema(schemas.LISTING_CAPTURES).parquet(lines_dir)
        cuts = price_cuts(lines.join(touched, "listing_id", "left_semi"), homes)
        if current is not None:
            cuts = cuts.unionByName(publish.read_current(spark, table_dir).join(touched, "listing_id", "left_anti"))
        publish.publish(cuts, table_dir, note=f"batch {batch_id}", version=batch_id + 1)

    run_stream(spark, data_dir, "listing_captures", refresh, f"{base}/checkpoint")
    return table_dir


def price_cut_impact_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All price cuts after the captures have been taken in as a stream."""
    cuts = publish.read_current(spark, run_price_cuts(spark, data_dir, as_of))
    if cuts is None:  # nothing has arrived yet
        cuts = price_cuts(tables.read_source(spark, data_dir, "listing_captures"), open_homes(Inputs(spark, data_dir, as_of).units))
    return cuts.select(*CUT_COLUMNS)
