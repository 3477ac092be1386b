"""Lazy access to the sources and the staged layers of one data folder.

Queries build on each other (snapshot on staged units, market answers on the comparables
mart, pricing on the mart's comp-set summary). ``Inputs`` hands out those DataFrames
without running anything: every attribute is a lazily built plan, and Catalyst prunes
the columns and pushes the filters of whatever query finally runs.

Snapshot and comparables mart are read from the tables that the nightly job last published,
if these were made from the very same source files with the same settings. Otherwise they
are built from the sources. Both give the same rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from rentwise import params
from rentwise.operators import comparables, snapshot, staging
from rentwise.sources import catalog, clustered, publish, tables

#: The nightly job and the tables that it publishes.
NIGHTLY_JOB = "nightly"
MART_TABLE = "unit_competitor_pairs"
SNAPSHOT_TABLE = "unit_snapshot"
FIGURES_TABLE = "property_figures"
PAGES_TABLE = "unit_pages"


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, as_of: date | str | None = None,
                 run_ts: datetime | str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = params.as_of(spark, as_of)
        self.run_ts = params.run_ts(spark, run_ts, self.as_of)

    @cached_property
    def rent_roll(self) -> DataFrame:
        return tables.read_rent_roll(self.spark, self.data_dir)

    @cached_property
    def competition(self) -> DataFrame:
        return tables.read_competition(self.spark, self.data_dir)

    @cached_property
    def pricing_requests(self) -> DataFrame:
        return tables.read_pricing_requests(self.spark, self.data_dir)

    @cached_property
    def units(self) -> DataFrame:
        return staging.stage_units(self.rent_roll, self.as_of)

    @cached_property
    def comps(self) -> DataFrame:
        return staging.stage_comps(self.competition)

    @cached_property
    def made_for(self) -> str:
        """Names the state of the sources and the settings that published tables are made for."""
        state = tables.source_state(self.spark, self.data_dir, ["rent_roll", "competition"])
        return f"{self.as_of}|{self.run_ts.isoformat()}|{state}"

    def published(self, table: str) -> DataFrame | None:
        """``table`` of the nightly job, if it was made for these sources and settings."""
        try:
            folder = f"{params.job_dir(self.spark, self.data_dir, NIGHTLY_JOB)}/{table}"
        except ValueError:  # the session has no folder for published tables
            return None
        if publish.current_commit(self.spark, folder) is None:
            return None
        return clustered.read_made_for(self.spark, folder, self.made_for)

    def build_snapshot(self) -> DataFrame:
        return snapshot.unit_snapshot(self.units, self.run_ts)

    def build_mart(self, buckets: int | None = None) -> DataFrame:
        return comparables.unit_competitor_pairs(self.units, self.comps, self.run_ts, buckets=buckets)

    @cached_property
    def snapshot(self) -> DataFrame:
        found = self.published(SNAPSHOT_TABLE)
        return self.build_snapshot() if found is None else found

    @cached_property
    def mart(self) -> DataFrame:
        found = self.published(MART_TABLE)
        return self.build_mart() if found is None else found

    @cached_property
    def comp_summary(self) -> DataFrame:
        """Figures of each unit key's comparables; without a published mart, its rows aren't made for them."""
        found = self.published(MART_TABLE)
        if found is None:
            return comparables.unit_comp_summary(self.units, self.comps, self.run_ts)
        return comparables.comp_summary(found)

    def with_comp_summary(self, columns: list[str], wanted: Column | None = None) -> DataFrame:
        """``columns`` of the ``wanted`` snapshot rows with the figures of their key's comparables, null without any."""
        found = self.published(MART_TABLE)
        if found is None:
            return comparables.with_comp_summary(self.build_snapshot(), self.comps, self.run_ts, columns, wanted)
        rows = self.snapshot if wanted is None else self.snapshot.filter(wanted)
        return rows.select(*dict.fromkeys(["property", "unit_id", *columns])).join(
            comparables.comp_summary(found), ["property", "unit_id"], "left")

    @cached_property
    def comp_rates(self) -> DataFrame:
        """Mean price per square foot of each unit key's comparables, found in the same way."""
        found = self.published(MART_TABLE)
        if found is None:
            return comparables.unit_comp_rates(self.units, self.comps, self.run_ts)
        return comparables.comp_rates(found)


class NamedInputs(Inputs):
    """The same layers over catalogue tables.

    With ``mart``, the name of a published comparables mart, comparables are read from there.
    """

    def __init__(self, spark: SparkSession, rent_roll: str, competition: str, mart: str | None = None,
                 as_of: date | str | None = None, run_ts: datetime | str | None = None):
        super().__init__(spark, "", as_of, run_ts)
        self.names = {"rent_roll": rent_roll, "competition": competition}
        self.mart_name = mart
        self.made_for = f"{self.as_of}|{self.run_ts.isoformat()}|{rent_roll}|{competition}"

    @cached_property
    def rent_roll(self) -> DataFrame:
        return tables.conform(catalog.named_table(self.spark, self.names["rent_roll"]), "rent_roll")

    @cached_property
    def competition(self) -> DataFrame:
        return tables.conform(catalog.named_table(self.spark, self.names["competition"]), "competition")

    def published(self, table: str) -> DataFrame | None:
        if table != MART_TABLE or self.mart_name is None:
            return None
        return catalog.named_table(self.spark, self.mart_name)
