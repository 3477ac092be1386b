"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a small table up to which every task gets all of them.
MAX_BROADCAST_ROWS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session without ``spark.checkpoint.dir`` is taken for a single-machine one and gets a
    new folder on that machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="rentwise-checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where it outlives lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def looked_up(few: DataFrame) -> DataFrame:
    """``few`` rows computed once and, unless they turn out to be many, sent to every task that joins with them."""
    few = stored(few)
    return F.broadcast(few) if few.count() <= MAX_BROADCAST_ROWS else few
