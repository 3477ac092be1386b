"""Run parameters shared by the jobs.

Every job takes its parameters as keyword arguments. A parameter left out is looked up
in the session configuration (``spark.rentwise.<name>``) and otherwise falls back to the
defaults below, which describe the rent-roll export the jobs are set up for: its
reference day for date arithmetic, the nightly run time on that day, and the property
and unit the dashboard opens on.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, time, timezone

from pyspark.sql import SparkSession

# Reference day of the rent-roll export: lease timing is measured against it.
DEFAULT_AS_OF = date(2026, 9, 1)
# The nightly mart build runs at 02:00 UTC.
NIGHTLY_RUN_TIME = time(2, 0, 0)
# Property and unit the property dashboard and single-unit views open on.
DEFAULT_PROPERTY = "Quillmere Commons"
DEFAULT_UNIT_ID = "1-101"
# Pricing defaults: demand elasticity per percent of price gap, maximum adjustment
# around the comparables' median, balanced-strategy weight of revenue.
DEFAULT_ELASTICITY = -0.003
MAX_ADJUSTMENT = 0.25
DEFAULT_WEIGHT = 0.5

_PREFIX = "spark.rentwise."


def _conf(spark: SparkSession, name: str) -> str | None:
    value = spark.conf.get(_PREFIX + name, None)
    return value if value not in (None, "") else None


def as_of(spark: SparkSession, value: date | str | None = None) -> date:
    """Reference day: the argument, else ``spark.rentwise.asOf``, else the export's day."""
    if value is None:
        value = _conf(spark, "asOf")
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def run_ts(spark: SparkSession, value: datetime | str | None = None, day: date | None = None) -> datetime:
    """Run timestamp (UTC): the argument, else ``spark.rentwise.runTs``, else 02:00 UTC on ``day``."""
    if value is None:
        value = _conf(spark, "runTs")
    if value is None:
        return datetime.combine(day or as_of(spark), NIGHTLY_RUN_TIME, tzinfo=timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value


def focus_property(spark: SparkSession, value: str | None = None) -> str:
    """Property of the property-level views: the argument, else ``spark.rentwise.property``."""
    if value is not None:
        return value
    return _conf(spark, "property") or DEFAULT_PROPERTY


def focus_unit(spark: SparkSession, value: str | None = None) -> str:
    """Unit label of the single-unit views: the argument, else ``spark.rentwise.unitId``."""
    if value is not None:
        return value
    return _conf(spark, "unitId") or DEFAULT_UNIT_ID


def work_dir(spark: SparkSession, value: str | None = None) -> str:
    """Shared folder for published tables and stream checkpoints.

    The argument, else ``spark.rentwise.warehouseDir``, else a ``rentwise`` folder under
    the cluster's ``spark.checkpoint.dir``. There is deliberately no machine-local
    fallback: on a cluster every executor must see the same folder.
    """
    if value:
        return value.rstrip("/")
    configured = _conf(spark, "warehouseDir")
    if configured:
        return configured.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        raise ValueError(
            "no shared folder configured: set spark.rentwise.warehouseDir or spark.checkpoint.dir"
        )
    return checkpoint_dir.rstrip("/") + "/rentwise"


def job_dir(spark: SparkSession, data_dir: str, name: str, root: str | None = None,
            *settings: object) -> str:
    """Folder of job ``name`` for the sources in ``data_dir``, under the shared work folder.

    A job whose state depends on ``settings`` has a folder of its own for each of them.
    """
    identity = "|".join([data_dir.rstrip("/"), *map(str, settings)])
    tag = hashlib.sha1(identity.encode()).hexdigest()[:12]
    return f"{work_dir(spark, root)}/{tag}/{name}"
